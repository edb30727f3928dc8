SELECT id, bssid, lat, lon FROM (
    SELECT DISTINCT * FROM (
        SELECT id, bssid, lat, lon, updated, data_source AS data FROM ap_dump_2017
        UNION ALL SELECT id, bssid, lat, lon, updated, data FROM ap_dump_2018
        UNION ALL SELECT id, bssid, lat, lon, updated, data FROM ap_dump_2019
    )
)
