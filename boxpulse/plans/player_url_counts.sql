-- count per known player URL beside the number of counted rows
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
urls AS (
  SELECT playerUrl, count(*) AS count FROM m
  WHERE playerUrl IS NOT NULL AND playerUrl <> 'X' GROUP BY playerUrl
)
SELECT playerUrl, count, CAST((SELECT sum(count) FROM urls) AS BIGINT) AS countAll FROM urls
