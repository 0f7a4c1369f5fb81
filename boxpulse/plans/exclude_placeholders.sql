-- reports with a known player URL
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
)
SELECT * FROM m WHERE playerUrl IS NOT NULL AND playerUrl <> 'X'
