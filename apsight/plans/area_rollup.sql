WITH g AS (SELECT * FROM ({georeferenced_rows})),
v AS (
    SELECT 'city' AS level, snapshot, NULL::BIGINT AS commune_code, NULL::BIGINT AS zone, NULL::BIGINT AS block_id, vendor, count(DISTINCT bssid) AS n FROM g GROUP BY snapshot, vendor
    UNION ALL
    SELECT 'commune', snapshot, commune_code, NULL, NULL, vendor, count(DISTINCT bssid) FROM g GROUP BY snapshot, commune_code, vendor
    UNION ALL
    SELECT 'zone', snapshot, commune_code, zone, NULL, vendor, count(DISTINCT bssid) FROM g GROUP BY snapshot, commune_code, zone, vendor
    UNION ALL
    SELECT 'block', snapshot, commune_code, zone, block_id, vendor, count(DISTINCT bssid) FROM g GROUP BY snapshot, commune_code, zone, block_id, vendor
),
a AS (
    SELECT 'city' AS level, snapshot, NULL::BIGINT AS commune_code, NULL::BIGINT AS zone, NULL::BIGINT AS block_id, count(DISTINCT bssid) AS n_area FROM g GROUP BY snapshot
    UNION ALL
    SELECT 'commune', snapshot, commune_code, NULL, NULL, count(DISTINCT bssid) FROM g GROUP BY snapshot, commune_code
    UNION ALL
    SELECT 'zone', snapshot, commune_code, zone, NULL, count(DISTINCT bssid) FROM g GROUP BY snapshot, commune_code, zone
    UNION ALL
    SELECT 'block', snapshot, commune_code, zone, block_id, count(DISTINCT bssid) FROM g GROUP BY snapshot, commune_code, zone, block_id
)
SELECT v.level, CAST(v.snapshot AS INTEGER) AS snapshot, v.commune_code, v.zone, v.block_id, v.vendor,
       v.n AS n_networks, a.n_area, CAST(v.n AS DOUBLE) / a.n_area AS share
FROM v JOIN a
  ON v.level = a.level AND v.snapshot = a.snapshot
 AND v.commune_code IS NOT DISTINCT FROM a.commune_code
 AND v.zone IS NOT DISTINCT FROM a.zone
 AND v.block_id IS NOT DISTINCT FROM a.block_id
