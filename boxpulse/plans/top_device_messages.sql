-- every report of the ten most active devices
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
top AS (
  SELECT mac, count(*) AS messages FROM m WHERE mac IS NOT NULL GROUP BY mac
  ORDER BY messages DESC, mac LIMIT 10
)
SELECT * FROM m WHERE mac IN (SELECT mac FROM top)
