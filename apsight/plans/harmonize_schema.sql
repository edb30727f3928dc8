SELECT id, bssid, lat, lon, updated, data_source AS data FROM ap_dump_2017
