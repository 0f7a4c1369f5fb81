-- centres of the newest complete model in long form
WITH complete AS (
  SELECT batch_id FROM model_state WHERE cluster BETWEEN 1 AND 5
  GROUP BY batch_id HAVING count(DISTINCT cluster) = 5
),
model AS (
  SELECT DISTINCT batch_id, cluster, center, weight FROM model_state
  WHERE batch_id = (SELECT max(batch_id) FROM complete) AND cluster BETWEEN 1 AND 5
)
SELECT cluster, CAST(i AS INTEGER) AS col, center[i] AS value FROM model, range(1, 15) t(i)
