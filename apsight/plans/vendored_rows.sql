-- In-box typed observations split into prefix and device part, with the
-- vendor found by exact prefix equality.
SELECT o.snapshot, o.id, o.bssid, o.lat, o.lon, o.oui, o.nic, l.vendor
FROM (
    SELECT *,
           CASE WHEN length(bssid) > 6 THEN substr(bssid, 1, length(bssid) - 6) ELSE '' END AS oui,
           CASE WHEN length(bssid) > 6 THEN substr(bssid, 7, length(bssid) - 6) ELSE '' END AS nic
    FROM ({bbox_filter})
) o
JOIN ({vendor_registry_build}) l ON o.oui = l.oui
