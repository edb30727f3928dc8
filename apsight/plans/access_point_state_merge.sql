WITH o AS (SELECT * FROM ({snapshot_ingest}) WHERE bssid IS NOT NULL),
s AS (
    SELECT bssid, min(snapshot) AS first_seen, max(snapshot) AS last_seen,
           CAST(count(DISTINCT snapshot) AS INTEGER) AS n_snapshots,
           arg_max(id, (snapshot, id, -lat, -lon)) AS id,
           arg_max(lat, (snapshot, id, -lat, -lon)) AS lat,
           arg_max(lon, (snapshot, id, -lat, -lon)) AS lon
    FROM o GROUP BY bssid
)
SELECT bssid, first_seen, last_seen, n_snapshots, id, lat, lon FROM s
