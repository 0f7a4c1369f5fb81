-- macs whose weights do not sum to exactly 1
SELECT mac, CAST(sum(pvod) AS DECIMAL(21,10)) AS checksum FROM device_memberships
GROUP BY mac HAVING sum(pvod) <> 1
