SELECT snapshot, id, lat, lon,
       printf('POINT (%.6f %.6f)',
              round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(24, 12)), 6),
              round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(24, 12)), 6)) AS wkt
FROM ({bbox_filter})
