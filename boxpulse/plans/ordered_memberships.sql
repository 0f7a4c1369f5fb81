-- first 100 rows of Q by mac, cluster, pvod
SELECT CAST(row_number() OVER (ORDER BY mac, cluster, pvod) AS INTEGER) AS pos, mac, cluster, pvod
FROM device_memberships ORDER BY mac, cluster, pvod LIMIT 100
