WITH raw AS (
    SELECT 2017 AS snapshot, id, bssid, lat, lon, updated, data_source AS data FROM ap_dump_2017
    UNION ALL SELECT 2018, id, bssid, lat, lon, updated, data FROM ap_dump_2018
    UNION ALL SELECT 2019, id, bssid, lat, lon, updated, data FROM ap_dump_2019
),
n AS (SELECT snapshot, count(*) AS n_rows FROM raw GROUP BY snapshot),
d AS (
    SELECT 2017 AS snapshot, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ap_dump_2017)
    UNION ALL SELECT 2018, count(*) FROM (SELECT DISTINCT * FROM ap_dump_2018)
    UNION ALL SELECT 2019, count(*) FROM (SELECT DISTINCT * FROM ap_dump_2019)
),
v AS (
    SELECT snapshot, count(*) AS n_valid,
           count(*) FILTER (WHERE NOT (lat >= -33.65 AND lat <= -33.28 AND lon >= -70.81 AND lon <= -70.50)) AS n_outside_box
    FROM ({snapshot_ingest}) GROUP BY snapshot
),
u AS (
    SELECT snapshot,
           count(*) FILTER (WHERE reason = 'unknown_vendor') AS n_unknown_vendor,
           count(*) FILTER (WHERE reason = 'outside_blocks') AS n_outside_blocks
    FROM ({unmatched_observations}) GROUP BY snapshot
),
b AS (SELECT snapshot, count(*) AS n_in_box FROM ({bbox_filter}) GROUP BY snapshot)
SELECT n.snapshot, n.n_rows, n.n_rows - d.n_distinct AS n_repeated,
       n.n_rows - coalesce(v.n_valid, 0) AS n_invalid_coord,
       coalesce(v.n_outside_box, 0) AS n_outside_box,
       coalesce(u.n_unknown_vendor, 0) AS n_unknown_vendor,
       coalesce(u.n_outside_blocks, 0) AS n_outside_blocks,
       coalesce(b.n_in_box, 0) - coalesce(u.n_unknown_vendor, 0) - coalesce(u.n_outside_blocks, 0) AS n_matched
FROM n JOIN d USING (snapshot) LEFT JOIN v USING (snapshot) LEFT JOIN u USING (snapshot) LEFT JOIN b USING (snapshot)
