-- attribute values with no stored membership
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
attrs AS (
  SELECT mac, 'msgType' AS columnName, msgType AS value FROM m
  UNION ALL
  SELECT mac, 'streamType', streamType FROM m
)
SELECT DISTINCT a.columnName, a.value FROM attrs a
WHERE a.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM attribute_memberships j WHERE j.columnName = a.columnName AND j.value = a.value)
