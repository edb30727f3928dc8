SELECT b.snapshot, b.id, b.bssid, b.lat, b.lon, b.norm_bssid,
       substr(b.norm_bssid, 1, 6) AS oui, substr(b.norm_bssid, 7, 6) AS nic, l.vendor
FROM (
    SELECT *, upper(regexp_replace(bssid, '[:\-. ]', '', 'g')) AS norm_bssid FROM ({bbox_filter})
) b
JOIN ({vendor_registry_build}) l
  ON regexp_full_match(b.norm_bssid, '[0-9A-F]{12}') AND substr(b.norm_bssid, 1, 6) = l.oui
