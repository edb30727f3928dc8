SELECT snapshot, id, bssid, lat, lon, oui, nic, vendor FROM ({vendored_rows})
