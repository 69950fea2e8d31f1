-- Tokens with a response in ISO 2025 week 1, the week of 2024-12-31 12:00.
SELECT DISTINCT anon_token FROM responses
WHERE anon_token IS NOT NULL AND isoyear(submitted_at) = 2025 AND weekofyear(submitted_at) = 1
