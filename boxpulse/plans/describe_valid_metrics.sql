-- summary of 20 metrics over the rows where each is known
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
)
SELECT 'lost' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(lost >= 0, false) THEN lost END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'mdiDf' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(mdiDf >= 0, false) THEN mdiDf END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'mdiMlr' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(mdiMlr >= 0, false) THEN mdiMlr END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'regionId' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(regionId >= 0, false) THEN regionId END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'contentType' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(contentType >= 0, false) THEN contentType END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'transportOuter' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(transportOuter >= 0, false) THEN transportOuter END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'transportInner' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(transportInner >= 0, false) THEN transportInner END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'channelId' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(channelId >= 0, false) THEN channelId END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'playSession' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(playSession >= 0, false) THEN playSession END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'scrambled' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(scrambled >= 0, false) THEN scrambled END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'powerState' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(powerState >= 0, false) THEN powerState END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'casType' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(casType > 0, false) THEN casType END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'casKeyTime' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(casKeyTime > 0, false) THEN casKeyTime END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'vidFrames' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(vidFrames > 0, false) THEN vidFrames END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'audFrames' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(audFrames > 0, false) THEN audFrames END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'audDataErrors' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(audFrames > 0 AND audDataErrors IS NOT NULL, false) THEN audDataErrors END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'sdpObjectId' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(sdpObjectId >= 0, false) THEN sdpObjectId END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'dvbLevelGood' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(dvbLevelGood >= 0, false) THEN dvbLevelGood END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'dvbLevel' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(dvbLevel >= 0, false) THEN dvbLevel END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'dvbFrequency' AS metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST(CASE WHEN coalesce(dvbFrequency >= 0, false) THEN dvbFrequency END AS DOUBLE) AS v FROM m)
