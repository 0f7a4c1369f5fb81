-- N: reports per mac, column and value
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
attrs AS (
  SELECT mac, 'msgType' AS columnName, msgType AS value FROM m
  UNION ALL
  SELECT mac, 'streamType', streamType FROM m
)
SELECT mac, value, count(*) AS count, columnName FROM attrs
WHERE mac IS NOT NULL AND value IS NOT NULL GROUP BY mac, columnName, value
