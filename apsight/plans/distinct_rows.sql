SELECT DISTINCT id, bssid, lat, lon, updated, data FROM ap_dump_2019
