-- reports where lost is known
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
)
SELECT * FROM m WHERE coalesce(lost >= 0, false)
