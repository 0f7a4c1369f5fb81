-- per mac: reports, reports with buffer underruns, share
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
)
SELECT mac, count(*) AS messages, count(*) FILTER (WHERE bufUnderruns > 0) AS failures,
       CAST(count(*) FILTER (WHERE bufUnderruns > 0) AS DOUBLE) / count(*) AS share
FROM m WHERE mac IS NOT NULL GROUP BY mac
