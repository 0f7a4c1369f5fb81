-- frequency of each value of the categorical fields
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
cat AS (
SELECT 'msgType' AS columnName, CAST(msgType AS VARCHAR) AS value FROM m
UNION ALL
SELECT 'streamType' AS columnName, CAST(streamType AS VARCHAR) AS value FROM m
UNION ALL
SELECT 'lostOverflow' AS columnName, CAST(lostOverflow AS VARCHAR) AS value FROM m
UNION ALL
SELECT 'plc' AS columnName, CAST(plc AS VARCHAR) AS value FROM m
UNION ALL
SELECT 'spyVersion' AS columnName, CAST(spyVersion AS VARCHAR) AS value FROM m
)
SELECT columnName, value, count(*) AS count FROM cat GROUP BY columnName, value
