WITH g AS (SELECT * FROM ({georeferenced_rows})),
v AS (
    SELECT snapshot, commune_code, vendor, count(DISTINCT bssid) AS n_networks
    FROM g GROUP BY snapshot, commune_code, vendor
),
t AS (
    SELECT snapshot, commune_code, count(DISTINCT bssid) AS total FROM g GROUP BY snapshot, commune_code
),
r AS (
    SELECT v.*, t.total,
           row_number() OVER (PARTITION BY v.snapshot, v.commune_code
                              ORDER BY v.n_networks DESC, v.vendor ASC) AS rk
    FROM v JOIN t USING (snapshot, commune_code)
)
SELECT CAST(snapshot AS INTEGER) AS snapshot, commune_code, CAST(rk AS INTEGER) AS rank, vendor,
       n_networks, CAST(n_networks AS DOUBLE) / total AS share
FROM r WHERE rk <= 5
