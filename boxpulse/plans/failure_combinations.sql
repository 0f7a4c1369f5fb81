-- reports and failures for every combination of one to five attribute values
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1) FROM stb_messages
),
counts AS (
  SELECT msgType, streamType, lostOverflow, plc, spyVersion,
         count(*) AS reports, count(*) FILTER (bufUnderruns > 0) AS failures
  FROM m GROUP BY CUBE (msgType, streamType, lostOverflow, plc, spyVersion)
  HAVING (GROUPING(msgType) = 1 OR msgType IS NOT NULL) AND (GROUPING(streamType) = 1 OR streamType IS NOT NULL)
    AND (GROUPING(lostOverflow) = 1 OR lostOverflow IS NOT NULL) AND (GROUPING(plc) = 1 OR plc IS NOT NULL)
    AND (GROUPING(spyVersion) = 1 OR spyVersion IS NOT NULL)
    AND GROUPING(msgType, streamType, lostOverflow, plc, spyVersion) < 31
)
SELECT *, failures / reports AS share,
       (failures / reports) / nullif((SELECT count(*) FILTER (bufUnderruns > 0) / count(*) FROM m), 0) AS lift
FROM counts
