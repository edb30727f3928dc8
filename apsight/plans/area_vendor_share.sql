WITH c AS (
    SELECT CAST(snapshot AS INTEGER) AS snapshot, block_id, commune_code, zone, block, vendor,
           count(DISTINCT bssid) AS n_networks
    FROM ({georeferenced_rows})
    GROUP BY snapshot, block_id, commune_code, zone, block, vendor
), t AS (
    SELECT snapshot, block_id, count(DISTINCT bssid) AS n_area
    FROM ({georeferenced_rows})
    GROUP BY snapshot, block_id
)
SELECT c.*, t.n_area, CAST(c.n_networks AS DOUBLE) / t.n_area AS share
FROM c JOIN t USING (snapshot, block_id)
