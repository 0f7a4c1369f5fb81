-- how often each attribute value occurs among the reports nearest to each stored centre, beside all reports
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
v AS MATERIALIZED (
  SELECT row_number() OVER () AS id, msgType, streamType, lostOverflow, plc, spyVersion, [CAST(received AS DOUBLE), CAST(linkFaults AS DOUBLE), CAST(restored AS DOUBLE), CAST(overflow AS DOUBLE), CAST(underflow AS DOUBLE), CAST(uptime AS DOUBLE), CAST(vidDecodeErrors AS DOUBLE), CAST(vidDataErrors AS DOUBLE), CAST(avTimeSkew AS DOUBLE), CAST(avPeriodSkew AS DOUBLE), CAST(bufUnderruns AS DOUBLE), CAST(bufOverruns AS DOUBLE), CAST(dvbLevel AS DOUBLE), CAST(curBitrate AS DOUBLE)] AS features FROM m
  WHERE mac IS NOT NULL AND received IS NOT NULL AND linkFaults IS NOT NULL AND restored IS NOT NULL AND overflow IS NOT NULL AND underflow IS NOT NULL AND uptime IS NOT NULL AND vidDecodeErrors IS NOT NULL AND vidDataErrors IS NOT NULL AND avTimeSkew IS NOT NULL AND avPeriodSkew IS NOT NULL AND bufUnderruns IS NOT NULL AND bufOverruns IS NOT NULL AND dvbLevel IS NOT NULL AND curBitrate IS NOT NULL
),
complete AS (
  SELECT batch_id FROM model_state WHERE cluster BETWEEN 1 AND 5
  GROUP BY batch_id HAVING count(DISTINCT cluster) = 5
),
model AS (
  SELECT DISTINCT batch_id, cluster, center, weight FROM model_state
  WHERE batch_id = (SELECT max(batch_id) FROM complete) AND cluster BETWEEN 1 AND 5
),
d AS (
  SELECT v.id, c.cluster, (v.features[1] - c.center[1]) * (v.features[1] - c.center[1]) + (v.features[2] - c.center[2]) * (v.features[2] - c.center[2]) + (v.features[3] - c.center[3]) * (v.features[3] - c.center[3]) + (v.features[4] - c.center[4]) * (v.features[4] - c.center[4]) + (v.features[5] - c.center[5]) * (v.features[5] - c.center[5]) + (v.features[6] - c.center[6]) * (v.features[6] - c.center[6]) + (v.features[7] - c.center[7]) * (v.features[7] - c.center[7]) + (v.features[8] - c.center[8]) * (v.features[8] - c.center[8]) + (v.features[9] - c.center[9]) * (v.features[9] - c.center[9]) + (v.features[10] - c.center[10]) * (v.features[10] - c.center[10]) + (v.features[11] - c.center[11]) * (v.features[11] - c.center[11]) + (v.features[12] - c.center[12]) * (v.features[12] - c.center[12]) + (v.features[13] - c.center[13]) * (v.features[13] - c.center[13]) + (v.features[14] - c.center[14]) * (v.features[14] - c.center[14]) AS dist
  FROM v, model c
),
a AS (
  SELECT id, arg_min(cluster, (dist, cluster)) AS cluster FROM d GROUP BY id
),
pairs AS (
  UNPIVOT (SELECT cluster, msgType, streamType, lostOverflow, plc, spyVersion FROM a JOIN v USING (id)) ON msgType, streamType, lostOverflow, plc, spyVersion INTO NAME columnName VALUE value
),
n AS (
  SELECT cluster, columnName, value, count(*) AS count FROM pairs GROUP BY ALL
),
shares AS (
  SELECT *, count / sum(count) OVER (PARTITION BY columnName, cluster) AS cluster_share,
         sum(count) OVER (PARTITION BY columnName, value) / sum(count) OVER (PARTITION BY columnName) AS overall_share
  FROM n
)
SELECT cluster, columnName, value, count, cluster_share, overall_share, cluster_share / overall_share AS lift FROM shares
