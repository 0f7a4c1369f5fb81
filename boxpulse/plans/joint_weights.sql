-- H: Q left-joined to J on cluster, product of weights
SELECT q.mac, q.cluster, j.columnName, j.value, CAST(q.pvod * j.pvod AS DECIMAL(23,20)) AS pvodQJ
FROM device_memberships q LEFT JOIN attribute_memberships j ON q.cluster = j.cluster
