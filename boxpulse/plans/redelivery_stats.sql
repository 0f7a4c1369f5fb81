-- per receive day: rows, records, redelivered copies, producer retries
WITH rows AS (
  SELECT CAST(date_trunc('day', timezone('UTC', received_at)) AS DATE) AS day, count(*) AS rows FROM telemetry_lines GROUP BY 1
),
recs AS (
  SELECT DISTINCT record_id, value, CAST(date_trunc('day', timezone('UTC', received_at)) AS DATE) AS day FROM telemetry_lines
),
firsts AS (SELECT value, min(record_id) AS first_id FROM recs WHERE value IS NOT NULL AND value <> '' GROUP BY value),
retried AS (
  SELECT r.day, count(*) AS retried FROM recs r JOIN firsts f ON r.value = f.value WHERE r.record_id > f.first_id GROUP BY r.day
),
per_day AS (SELECT day, count(*) AS records FROM recs GROUP BY day)
SELECT rows.day, rows.rows, per_day.records, rows.rows - per_day.records AS redelivered, CAST(coalesce(retried.retried, 0) AS BIGINT) AS retried
FROM rows JOIN per_day USING (day) LEFT JOIN retried USING (day)
