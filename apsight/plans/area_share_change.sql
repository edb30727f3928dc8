WITH g AS (SELECT * FROM ({georeferenced_rows}) WHERE snapshot IN (2018, 2019)),
v AS (
    SELECT commune_code, zone, vendor,
           count(DISTINCT CASE WHEN snapshot = 2018 THEN bssid END) AS n_before,
           count(DISTINCT CASE WHEN snapshot = 2019 THEN bssid END) AS n_after
    FROM g GROUP BY commune_code, zone, vendor
),
z AS (
    SELECT commune_code, zone,
           count(DISTINCT CASE WHEN snapshot = 2018 THEN bssid END) AS total_before,
           count(DISTINCT CASE WHEN snapshot = 2019 THEN bssid END) AS total_after
    FROM g GROUP BY commune_code, zone
)
SELECT v.commune_code, v.zone, v.vendor, v.n_before, v.n_after, z.total_before, z.total_after,
       CASE WHEN z.total_before > 0 THEN CAST(v.n_before AS DOUBLE) / z.total_before END AS share_before,
       CASE WHEN z.total_after > 0 THEN CAST(v.n_after AS DOUBLE) / z.total_after END AS share_after,
       CASE WHEN z.total_after > 0 THEN CAST(v.n_after AS DOUBLE) / z.total_after END
         - CASE WHEN z.total_before > 0 THEN CAST(v.n_before AS DOUBLE) / z.total_before END AS share_change
FROM v JOIN z USING (commune_code, zone)
