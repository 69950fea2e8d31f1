-- Week start, calendar-year heatmap label and ISO-year label of every timed response.
SELECT id, submitted_at,
       CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
       CAST(year(submitted_at) AS VARCHAR) || '-KW' || lpad(CAST(weekofyear(submitted_at) AS VARCHAR), 2, '0') AS week_label,
       CAST(isoyear(submitted_at) AS VARCHAR) || '-KW' || lpad(CAST(weekofyear(submitted_at) AS VARCHAR), 2, '0') AS iso_week_label
FROM responses
WHERE submitted_at IS NOT NULL
