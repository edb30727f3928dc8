WITH g AS (SELECT * FROM ({georeferenced_rows}) WHERE snapshot IN (2018, 2019)),
c AS (
    SELECT commune_code, max(commune) AS commune,
           count(DISTINCT CASE WHEN snapshot = 2018 THEN bssid END) AS total_2018,
           count(DISTINCT CASE WHEN snapshot = 2019 THEN bssid END) AS total_2019
    FROM g GROUP BY commune_code
),
t(vendor) AS (VALUES ('ARRIS Group, Inc.'), ('Cisco Systems, Inc'), ('Technicolor CH USA Inc.')),
n AS (
    SELECT c.commune_code, c.commune, t.vendor, c.total_2018, c.total_2019,
           (SELECT count(DISTINCT bssid) FROM g WHERE g.commune_code = c.commune_code AND g.vendor = t.vendor AND g.snapshot = 2018) AS count_2018,
           (SELECT count(DISTINCT bssid) FROM g WHERE g.commune_code = c.commune_code AND g.vendor = t.vendor AND g.snapshot = 2019) AS count_2019
    FROM c, t
)
SELECT commune_code, commune, vendor, count_2018, count_2019, total_2018, total_2019,
       CASE WHEN total_2018 > 0 THEN CAST(count_2018 AS DOUBLE) / total_2018 END AS share_2018,
       CASE WHEN total_2019 > 0 THEN CAST(count_2019 AS DOUBLE) / total_2019 END AS share_2019,
       count_2019 - count_2018 AS count_change,
       CASE WHEN total_2019 > 0 THEN CAST(count_2019 AS DOUBLE) / total_2019 END
         - CASE WHEN total_2018 > 0 THEN CAST(count_2018 AS DOUBLE) / total_2018 END AS share_change
FROM n
