-- Pending sign-ups oldest first with the total count.
SELECT id, first_name, email, requested_team, pseudonym, created_at,
       CAST(row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS INTEGER) AS position,
       count(*) OVER () AS pending
FROM registrations WHERE status = 'ausstehend'
