-- mac and the 14-feature vector of every complete report
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
v AS (
  SELECT mac, [CAST(received AS DOUBLE), CAST(linkFaults AS DOUBLE), CAST(restored AS DOUBLE), CAST(overflow AS DOUBLE), CAST(underflow AS DOUBLE), CAST(uptime AS DOUBLE), CAST(vidDecodeErrors AS DOUBLE), CAST(vidDataErrors AS DOUBLE), CAST(avTimeSkew AS DOUBLE), CAST(avPeriodSkew AS DOUBLE), CAST(bufUnderruns AS DOUBLE), CAST(bufOverruns AS DOUBLE), CAST(dvbLevel AS DOUBLE), CAST(curBitrate AS DOUBLE)] AS features FROM m
  WHERE mac IS NOT NULL AND received IS NOT NULL AND linkFaults IS NOT NULL AND restored IS NOT NULL AND overflow IS NOT NULL AND underflow IS NOT NULL AND uptime IS NOT NULL AND vidDecodeErrors IS NOT NULL AND vidDataErrors IS NOT NULL AND avTimeSkew IS NOT NULL AND avPeriodSkew IS NOT NULL AND bufUnderruns IS NOT NULL AND bufOverruns IS NOT NULL AND dvbLevel IS NOT NULL AND curBitrate IS NOT NULL
)
SELECT mac, features FROM v
