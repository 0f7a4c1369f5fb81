-- raw failure records: token 44 an integer above 0
SELECT DISTINCT record_id, value FROM telemetry_lines
WHERE coalesce(regexp_full_match(string_split(value, ' ')[45], '\+?0*[1-9][0-9]*'), false)
