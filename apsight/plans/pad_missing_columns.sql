SELECT 2017 AS snapshot, id, bssid, lat, lon, updated, NULL::VARCHAR AS data, data_source, "range", created FROM ap_dump_2017
UNION ALL SELECT 2018, id, bssid, lat, lon, updated, data, NULL, NULL, NULL FROM ap_dump_2018
UNION ALL SELECT 2019, id, bssid, lat, lon, updated, data, NULL, NULL, NULL FROM ap_dump_2019
