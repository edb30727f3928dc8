WITH p AS (SELECT DISTINCT snapshot, block_id, bssid, lat, lon FROM ({georeferenced_rows}))
SELECT CAST(snapshot AS INTEGER) AS snapshot, block_id, count(*) AS n_positions,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon,
       stddev_samp(lat) AS std_lat, stddev_samp(lon) AS std_lon
FROM p GROUP BY snapshot, block_id
