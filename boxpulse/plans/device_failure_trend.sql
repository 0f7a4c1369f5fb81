-- per mac and UTC day of serverDate: reports, failures, share, the share on the device's previous reporting day and the change
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1) FROM stb_messages
),
per_day AS (
  SELECT mac, CAST(date_trunc('day', timezone('UTC', serverDate)) AS DATE) AS day, count(*) AS messages,
         count(*) FILTER (WHERE bufUnderruns > 0) AS failures
  FROM m WHERE mac IS NOT NULL AND serverDate IS NOT NULL GROUP BY 1, 2
),
shares AS (
  SELECT *, CAST(failures AS DOUBLE) / messages AS share FROM per_day
)
SELECT mac, day, messages, failures, share,
       lag(share) OVER (PARTITION BY mac ORDER BY day) AS previous_share,
       share - lag(share) OVER (PARTITION BY mac ORDER BY day) AS change
FROM shares
