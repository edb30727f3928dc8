WITH typed AS (
    SELECT id, bssid, CAST(trim(lat) AS DOUBLE) AS lat, CAST(trim(lon) AS DOUBLE) AS lon
    FROM ({union_snapshots})
    WHERE regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
v AS (
    SELECT o.*, l.vendor
    FROM (
        SELECT *,
               CASE WHEN length(bssid) > 6 THEN substr(bssid, 1, length(bssid) - 6) ELSE '' END AS oui,
               CASE WHEN length(bssid) > 6 THEN substr(bssid, 7, length(bssid) - 6) ELSE '' END AS nic
        FROM typed
        WHERE lat >= -33.65 AND lat <= -33.28 AND lon >= -70.81 AND lon <= -70.50
    ) o
    JOIN ({vendor_registry_build}) l ON o.oui = l.oui
),
g AS (
    SELECT v.id, v.oui, v.nic, v.vendor, e.block_id, e.commune, e.zone, e.block,
           printf('POINT (%.6f %.6f)',
                  round(CAST(CAST(v.lon AS VARCHAR) AS DECIMAL(24, 12)), 6),
                  round(CAST(CAST(v.lat AS VARCHAR) AS DECIMAL(24, 12)), 6)) AS wkt
    FROM v
    JOIN ({block_edges}) e
      ON v.lon > e.min_x AND v.lon < e.max_x AND v.lat > e.min_y AND v.lat < e.max_y
    WHERE NOT list_bool_or(list_transform(e.edges, lambda s:
              ((s.bx - s.ax) * (v.lat - s.ay) - (v.lon - s.ax) * (s.by - s.ay)) = 0
              AND v.lon BETWEEN least(s.ax, s.bx) AND greatest(s.ax, s.bx)
              AND v.lat BETWEEN least(s.ay, s.by) AND greatest(s.ay, s.by)))
      AND len(list_filter(e.edges, lambda s:
              ((s.ay > v.lat) <> (s.by > v.lat))
              AND ((((s.bx - s.ax) * (v.lat - s.ay) - (v.lon - s.ax) * (s.by - s.ay)) > 0) = (s.by > s.ay)))) % 2 = 1
),
f AS (
    SELECT *,
           CAST(vendor = 'ARRIS Group, Inc.' AS BIGINT) AS q_ARRIS_Group,
           CAST(vendor = 'Cisco Systems, Inc' AS BIGINT) AS q_Cisco_Systems_Inc,
           CAST(vendor = 'Technicolor CH USA Inc.' AS BIGINT) AS q_Technicolor
    FROM g
),
n AS (SELECT coalesce(sum(q_ARRIS_Group + q_Cisco_Systems_Inc + q_Technicolor), 0) AS n FROM f)
SELECT id, oui, nic, vendor, block_id, commune, zone, block, wkt, q_ARRIS_Group, q_Cisco_Systems_Inc, q_Technicolor,
       CASE WHEN q_ARRIS_Group = 1 THEN CASE WHEN n.n > 0 THEN 1.0::DOUBLE / n.n END ELSE 0.0::DOUBLE END AS p_ARRIS_Group,
       CASE WHEN q_Cisco_Systems_Inc = 1 THEN CASE WHEN n.n > 0 THEN 1.0::DOUBLE / n.n END ELSE 0.0::DOUBLE END AS p_Cisco_Systems_Inc,
       CASE WHEN q_Technicolor = 1 THEN CASE WHEN n.n > 0 THEN 1.0::DOUBLE / n.n END ELSE 0.0::DOUBLE END AS p_Technicolor
FROM f, n
