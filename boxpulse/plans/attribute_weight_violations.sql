-- attribute values whose weights do not sum to exactly 1
SELECT columnName, value, CAST(sum(pvod) AS DECIMAL(21,10)) AS checksum FROM attribute_memberships
GROUP BY columnName, value HAVING sum(pvod) <> 1
