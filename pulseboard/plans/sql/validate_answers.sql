-- Whether each distinct check-in has three answers in their domains.
WITH s AS (SELECT DISTINCT id, mood, workload, communication FROM submissions),
r AS (
  SELECT id,
         CASE WHEN mood IS NULL OR workload IS NULL OR communication IS NULL THEN 'incomplete'
              WHEN mood NOT BETWEEN 1 AND 5 OR communication NOT BETWEEN 1 AND 5
                   OR workload NOT IN ('zu_wenig', 'passt', 'zu_viel') THEN 'invalid_answer' END AS reason
  FROM s
)
SELECT id, reason IS NULL AS valid, reason FROM r
