-- statistics report in long form: summaries, category counts, player URL counts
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
),
urls AS (
  SELECT playerUrl, count(*) AS count FROM m
  WHERE playerUrl IS NOT NULL AND playerUrl <> 'X' GROUP BY playerUrl
),
summaries AS (
SELECT 'describe' AS section, 'counter' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(counter AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'received' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(received AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'linkFaults' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(linkFaults AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'restored' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(restored AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'overflow' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(overflow AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'underflow' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(underflow AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'uptime' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(uptime AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'vidDecodeErrors' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(vidDecodeErrors AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'vidDataErrors' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(vidDataErrors AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'avTimeSkew' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(avTimeSkew AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'avPeriodSkew' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(avPeriodSkew AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'bufUnderruns' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(bufUnderruns AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'bufOverruns' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(bufOverruns AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'dvbLevel' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(dvbLevel AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe' AS section, 'curBitrate' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(curBitrate AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'lost' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(lost >= 0, false) THEN lost END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'mdiDf' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(mdiDf >= 0, false) THEN mdiDf END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'mdiMlr' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(mdiMlr >= 0, false) THEN mdiMlr END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'regionId' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(regionId >= 0, false) THEN regionId END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'contentType' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(contentType >= 0, false) THEN contentType END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'transportOuter' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(transportOuter >= 0, false) THEN transportOuter END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'transportInner' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(transportInner >= 0, false) THEN transportInner END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'channelId' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(channelId >= 0, false) THEN channelId END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'playSession' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(playSession >= 0, false) THEN playSession END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'scrambled' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(scrambled >= 0, false) THEN scrambled END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'powerState' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(powerState >= 0, false) THEN powerState END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'casType' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(casType > 0, false) THEN casType END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'casKeyTime' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(casKeyTime > 0, false) THEN casKeyTime END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'vidFrames' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(vidFrames > 0, false) THEN vidFrames END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'audFrames' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(audFrames > 0, false) THEN audFrames END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'audDataErrors' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(audFrames > 0 AND audDataErrors IS NOT NULL, false) THEN audDataErrors END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'sdpObjectId' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(sdpObjectId >= 0, false) THEN sdpObjectId END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'dvbLevelGood' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(dvbLevelGood >= 0, false) THEN dvbLevelGood END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'dvbLevel' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(dvbLevel >= 0, false) THEN dvbLevel END AS DOUBLE) AS v FROM m)
UNION ALL
SELECT 'describe_valid' AS section, 'dvbFrequency' AS columnName, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
FROM (SELECT CAST(CASE WHEN coalesce(dvbFrequency >= 0, false) THEN dvbFrequency END AS DOUBLE) AS v FROM m)
)
SELECT section, columnName, 'count' AS item, c AS value FROM summaries
UNION ALL SELECT section, columnName, 'mean', mean FROM summaries
UNION ALL SELECT section, columnName, 'stddev', sd FROM summaries
UNION ALL SELECT section, columnName, 'min', mn FROM summaries
UNION ALL SELECT section, columnName, 'max', mx FROM summaries
UNION ALL SELECT 'category', columnName, value, CAST(count(*) AS DOUBLE) FROM cat GROUP BY columnName, value
UNION ALL SELECT 'player_url', 'playerUrl', playerUrl, CAST(count AS DOUBLE) FROM urls
UNION ALL SELECT 'player_url', 'playerUrl', NULL, CAST(coalesce((SELECT sum(count) FROM urls), 0) AS DOUBLE)
