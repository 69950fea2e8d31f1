-- Reminder log rows of the run: per team in deliveries, the count of delivered messages.
SELECT TIMESTAMP '2025-01-13 00:00:00' AS sent_at, team, CAST(count_if(delivered) AS INTEGER) AS sent_count
FROM deliveries WHERE team IS NOT NULL GROUP BY team
