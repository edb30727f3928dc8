SELECT CAST(snapshot AS INTEGER) AS snapshot, id, bssid, lat, lon, oui, nic, vendor,
       block_id, commune, zone, block, wkt
FROM ({georeferenced_rows})
