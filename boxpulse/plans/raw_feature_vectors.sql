-- 14-feature vector read straight from the raw tokens
WITH records AS (SELECT DISTINCT record_id, value FROM telemetry_lines),
split AS (SELECT record_id, string_split(value, ' ') AS tok FROM records)
SELECT record_id, [TRY_CAST(tok[9] AS DOUBLE), TRY_CAST(tok[10] AS DOUBLE), TRY_CAST(tok[14] AS DOUBLE), TRY_CAST(tok[15] AS DOUBLE), TRY_CAST(tok[16] AS DOUBLE), TRY_CAST(tok[35] AS DOUBLE), TRY_CAST(tok[39] AS DOUBLE), TRY_CAST(tok[40] AS DOUBLE), TRY_CAST(tok[43] AS DOUBLE), TRY_CAST(tok[44] AS DOUBLE), TRY_CAST(tok[45] AS DOUBLE), TRY_CAST(tok[46] AS DOUBLE), TRY_CAST(tok[49] AS DOUBLE), TRY_CAST(tok[51] AS DOUBLE)] AS features
FROM split WHERE coalesce(regexp_full_match(tok[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[15], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[16], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[35], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[39], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[40], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[43], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[44], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[45], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[46], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[49], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AND coalesce(regexp_full_match(tok[51], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
