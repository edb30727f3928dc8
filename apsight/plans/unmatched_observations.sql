WITH boxed AS (
    SELECT *, CASE WHEN length(bssid) > 6 THEN substr(bssid, 1, length(bssid) - 6) ELSE '' END AS oui
    FROM ({bbox_filter})
),
lookup AS ({vendor_registry_build}),
placed AS (SELECT DISTINCT snapshot, lat, lon FROM ({point_in_polygon_join}))
SELECT b.snapshot, b.id, b.bssid, b.lat, b.lon,
       CASE WHEN l.oui IS NULL THEN 'unknown_vendor' ELSE 'outside_blocks' END AS reason
FROM boxed b
LEFT JOIN lookup l ON b.oui = l.oui
LEFT JOIN placed p ON b.snapshot = p.snapshot AND b.lat = p.lat AND b.lon = p.lon
WHERE l.oui IS NULL OR p.lat IS NULL
