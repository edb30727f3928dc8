SELECT snapshot, id, bssid,
       CASE WHEN bssid IS NULL THEN NULL WHEN length(bssid) > 6 THEN substr(bssid, 1, length(bssid) - 6) ELSE '' END AS oui
FROM (
    SELECT 2017 AS snapshot, id, bssid FROM ap_dump_2017
    UNION ALL SELECT 2018, id, bssid FROM ap_dump_2018
    UNION ALL SELECT 2019, id, bssid FROM ap_dump_2019
)
