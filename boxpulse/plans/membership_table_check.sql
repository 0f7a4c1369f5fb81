-- health of both membership tables
WITH c AS (
SELECT 'device_memberships' AS table_name,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS keys,
       (SELECT count(DISTINCT cluster) FROM device_memberships) AS clusters,
       count(*) FILTER (WHERE total <> 1) AS bad_keys,
       count(*) FILTER (WHERE present < 4) AS missing
FROM (SELECT mac, count(*) AS rows, sum(pvod) AS total,
             count(DISTINCT CASE WHEN cluster BETWEEN 1 AND 4 THEN cluster END) AS present
      FROM device_memberships GROUP BY mac)
UNION ALL
SELECT 'attribute_memberships' AS table_name,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, count(*) AS keys,
       (SELECT count(DISTINCT cluster) FROM attribute_memberships) AS clusters,
       count(*) FILTER (WHERE total <> 1) AS bad_keys,
       count(*) FILTER (WHERE present < 4) AS missing
FROM (SELECT columnName, value, count(*) AS rows, sum(pvod) AS total,
             count(DISTINCT CASE WHEN cluster BETWEEN 1 AND 4 THEN cluster END) AS present
      FROM attribute_memberships GROUP BY columnName, value)
)
SELECT table_name, rows, keys, clusters, bad_keys, missing, clusters = 4 AND bad_keys = 0 AS ok FROM c
