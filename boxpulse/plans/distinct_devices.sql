-- distinct macs
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
)
SELECT DISTINCT mac FROM m WHERE mac IS NOT NULL
