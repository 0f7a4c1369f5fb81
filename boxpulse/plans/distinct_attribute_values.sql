-- distinct (columnName, value) of msgType and streamType
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
attrs AS (
  SELECT mac, 'msgType' AS columnName, msgType AS value FROM m
  UNION ALL
  SELECT mac, 'streamType', streamType FROM m
)
SELECT DISTINCT columnName, value FROM attrs WHERE value IS NOT NULL
