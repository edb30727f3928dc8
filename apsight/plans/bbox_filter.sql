SELECT * FROM (
    SELECT snapshot, id, bssid, CAST(trim(lat) AS DOUBLE) AS lat, CAST(trim(lon) AS DOUBLE) AS lon, updated, data
    FROM (
        SELECT 2017 AS snapshot, id, bssid, lat, lon, updated, data_source AS data FROM ap_dump_2017
        UNION ALL SELECT 2018, id, bssid, lat, lon, updated, data FROM ap_dump_2018
        UNION ALL SELECT 2019, id, bssid, lat, lon, updated, data FROM ap_dump_2019
    )
    WHERE regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
WHERE lat >= -33.65 AND lat <= -33.28 AND lon >= -70.81 AND lon <= -70.50
