-- runs of reports on one channel, each at most 30 minutes after the one before
WITH m AS (
  SELECT stbStructuredMessage0.mac AS mac, stbStructuredMessage0.mesDate AS sent,
         CASE WHEN stbStructuredMessage1.channelId >= 0 THEN stbStructuredMessage1.channelId END AS channel,
         stbStructuredMessage1.bufUnderruns > 0 AS failed
  FROM stb_messages
),
steps AS (
  SELECT *, row_number() OVER w AS place,
         coalesce(channel = lag(channel) OVER w AND sent <= lag(sent) OVER w + INTERVAL 30 MINUTE, false) AS goes_on
  FROM m WHERE mac IS NOT NULL AND sent IS NOT NULL
  WINDOW w AS (PARTITION BY mac ORDER BY sent, channel NULLS FIRST)
),
sessions AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY mac ORDER BY place) AS session FROM steps
)
SELECT mac, channel AS channelId, min(sent) AS started, max(sent) AS ended, count(*) AS reports,
       count(*) FILTER (failed) AS failures
FROM sessions WHERE channel IS NOT NULL GROUP BY mac, channel, session
