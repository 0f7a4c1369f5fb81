-- summary of counter and the 14 features, unfiltered
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
)
SELECT 'counter' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(counter AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'received' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(received AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'linkFaults' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(linkFaults AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'restored' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(restored AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'overflow' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(overflow AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'underflow' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(underflow AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'uptime' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(uptime AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'vidDecodeErrors' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(vidDecodeErrors AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'vidDataErrors' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(vidDataErrors AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'avTimeSkew' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(avTimeSkew AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'avPeriodSkew' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(avPeriodSkew AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'bufUnderruns' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(bufUnderruns AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'bufOverruns' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(bufOverruns AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'dvbLevel' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(dvbLevel AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'curBitrate' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(curBitrate AS DOUBLE) AS v FROM m)
