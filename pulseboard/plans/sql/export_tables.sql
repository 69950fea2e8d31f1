-- Manifest of the five exported tables.
SELECT 'responses' AS table_name, 'responses_20250113_0000.csv' AS file_name, count(*) AS rows FROM responses
UNION ALL SELECT 'participants', 'participants_20250113_0000.csv', count(*) FROM participants
UNION ALL SELECT 'registrations', 'registrations_20250113_0000.csv', count(*) FROM registrations
UNION ALL SELECT 'reminder_log', 'reminder_log_20250113_0000.csv', count(*) FROM reminder_log
UNION ALL SELECT 'teams', 'teams_20250113_0000.csv', count(*) FROM teams
