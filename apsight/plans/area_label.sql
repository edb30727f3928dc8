WITH g AS (SELECT * FROM ({georeferenced_rows}) WHERE snapshot IN (2018, 2019))
SELECT block_id,
       count(DISTINCT CASE WHEN snapshot = 2018 AND vendor = 'Cisco Systems, Inc' THEN bssid END) AS count_2018,
       count(DISTINCT CASE WHEN snapshot = 2019 AND vendor = 'Cisco Systems, Inc' THEN bssid END) AS count_2019,
       CASE WHEN count(DISTINCT CASE WHEN snapshot = 2018 AND vendor = 'Cisco Systems, Inc' THEN bssid END)
              <> count(DISTINCT CASE WHEN snapshot = 2019 AND vendor = 'Cisco Systems, Inc' THEN bssid END)
            THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM g GROUP BY block_id
