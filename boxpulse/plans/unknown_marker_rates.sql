-- share of reports in which each metric is unknown
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
rates AS (
SELECT 'lost' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(lost >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'mdiDf' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(mdiDf >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'mdiMlr' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(mdiMlr >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'regionId' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(regionId >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'contentType' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(contentType >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'transportOuter' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(transportOuter >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'transportInner' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(transportInner >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'channelId' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(channelId >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'playSession' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(playSession >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'scrambled' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(scrambled >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'powerState' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(powerState >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'casType' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(casType > 0, false)) AS unknown FROM m
UNION ALL
SELECT 'casKeyTime' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(casKeyTime > 0, false)) AS unknown FROM m
UNION ALL
SELECT 'vidFrames' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(vidFrames > 0, false)) AS unknown FROM m
UNION ALL
SELECT 'audFrames' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(audFrames > 0, false)) AS unknown FROM m
UNION ALL
SELECT 'audDataErrors' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(audFrames > 0 AND audDataErrors IS NOT NULL, false)) AS unknown FROM m
UNION ALL
SELECT 'sdpObjectId' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(sdpObjectId >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'dvbLevelGood' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(dvbLevelGood >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'dvbLevel' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(dvbLevel >= 0, false)) AS unknown FROM m
UNION ALL
SELECT 'dvbFrequency' AS metric, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(dvbFrequency >= 0, false)) AS unknown FROM m
)
SELECT metric, total, unknown, CAST(unknown AS DOUBLE) / total AS share FROM rates
