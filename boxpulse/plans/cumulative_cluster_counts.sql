-- running totals per (mac, cluster) of stored batch counts
SELECT mac, cluster, CAST(sum(count) AS BIGINT) AS count FROM cluster_counts GROUP BY mac, cluster
