WITH g AS (SELECT * FROM ({georeferenced_rows}) WHERE snapshot IN (2018, 2019))
SELECT block_id, vendor,
       count(DISTINCT CASE WHEN snapshot = 2018 THEN bssid END) AS n_before,
       count(DISTINCT CASE WHEN snapshot = 2019 THEN bssid END) AS n_after,
       count(DISTINCT CASE WHEN snapshot = 2019 THEN bssid END)
         - count(DISTINCT CASE WHEN snapshot = 2018 THEN bssid END) AS change
FROM g
GROUP BY block_id, vendor
