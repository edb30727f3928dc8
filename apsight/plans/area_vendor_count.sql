SELECT CAST(snapshot AS INTEGER) AS snapshot, block_id, commune_code, zone, block, vendor,
       count(DISTINCT bssid) AS n_networks
FROM ({georeferenced_rows})
GROUP BY snapshot, block_id, commune_code, zone, block, vendor
