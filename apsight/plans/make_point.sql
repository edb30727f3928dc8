SELECT snapshot, id, bssid, {'x': lon, 'y': lat} AS point FROM ({bbox_filter})
