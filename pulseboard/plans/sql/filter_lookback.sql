-- Responses submitted at or after 2025-01-13 minus 4 x 7 days.
SELECT * FROM responses WHERE submitted_at >= TIMESTAMP '2024-12-16 00:00:00'
