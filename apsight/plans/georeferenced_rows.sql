-- Georeferenced observations: vendored rows paired with every census block
-- whose rings strictly contain the point (even-odd rule over all rings,
-- boundary excluded).  DuckDB dialect.
SELECT v.snapshot, v.id, v.bssid, v.lat, v.lon, v.oui, v.nic, v.vendor,
       e.block_id, e.commune, e.commune_code, e.zone, e.block,
       printf('POINT (%.6f %.6f)',
              round(CAST(CAST(v.lon AS VARCHAR) AS DECIMAL(24, 12)), 6),
              round(CAST(CAST(v.lat AS VARCHAR) AS DECIMAL(24, 12)), 6)) AS wkt
FROM ({vendored_rows}) v
JOIN ({block_edges}) e
  ON v.lon > e.min_x AND v.lon < e.max_x AND v.lat > e.min_y AND v.lat < e.max_y
WHERE NOT list_bool_or(list_transform(e.edges, lambda g:
          ((g.bx - g.ax) * (v.lat - g.ay) - (v.lon - g.ax) * (g.by - g.ay)) = 0
          AND v.lon BETWEEN least(g.ax, g.bx) AND greatest(g.ax, g.bx)
          AND v.lat BETWEEN least(g.ay, g.by) AND greatest(g.ay, g.by)))
  AND len(list_filter(e.edges, lambda g:
          ((g.ay > v.lat) <> (g.by > v.lat))
          AND ((((g.bx - g.ax) * (v.lat - g.ay) - (v.lon - g.ax) * (g.by - g.ay)) > 0) = (g.by > g.ay)))) % 2 = 1
