-- count per known service account beside the number of counted rows
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
acc AS (
  SELECT serviceAccountNumber, count(*) AS count FROM m
  WHERE serviceAccountNumber IS NOT NULL AND serviceAccountNumber NOT IN ('-1', 'N/A') GROUP BY serviceAccountNumber
)
SELECT serviceAccountNumber, count, CAST((SELECT sum(count) FROM acc) AS BIGINT) AS countAll FROM acc
