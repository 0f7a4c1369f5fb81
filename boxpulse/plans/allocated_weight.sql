-- weight already given to each reporting mac, NULL if none
WITH m AS (
  SELECT UNNEST(stbStructuredMessage0), UNNEST(stbStructuredMessage1), UNNEST(stbStructuredMessage2)
  FROM stb_messages
),
devices AS (SELECT DISTINCT mac FROM m WHERE mac IS NOT NULL),
sums AS (SELECT mac, CAST(sum(pvod) AS DECIMAL(21,10)) AS sum_pvod FROM device_memberships GROUP BY mac)
SELECT d.mac, s.sum_pvod FROM devices d LEFT JOIN sums s ON d.mac = s.mac
