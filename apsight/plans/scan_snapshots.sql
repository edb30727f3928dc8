SELECT 2017 AS snapshot, id, bssid, lat, lon, updated, data_source AS data FROM ap_dump_2017
UNION ALL SELECT 2018, id, bssid, lat, lon, updated, data FROM ap_dump_2018
UNION ALL SELECT 2019, id, bssid, lat, lon, updated, data FROM ap_dump_2019
