-- sum over clusters of Q x J per mac and attribute value
SELECT q.mac, j.columnName, j.value, CAST(sum(CAST(q.pvod * j.pvod AS DECIMAL(23,20))) AS DECIMAL(33,20)) AS weight
FROM device_memberships q JOIN attribute_memberships j ON q.cluster = j.cluster
GROUP BY q.mac, j.columnName, j.value
