WITH g AS (SELECT * FROM ({georeferenced_rows})),
v AS (SELECT snapshot, block_id, vendor, count(DISTINCT bssid) AS n FROM g GROUP BY snapshot, block_id, vendor),
b AS (
    SELECT snapshot, block_id, count(DISTINCT bssid) AS n_networks, count(DISTINCT vendor) AS n_vendors,
           count(DISTINCT oui) AS n_ouis,
           count(DISTINCT bssid) FILTER (WHERE vendor IN ('ARRIS Group, Inc.', 'Cisco Systems, Inc', 'Technicolor CH USA Inc.')) AS n_tracked
    FROM g GROUP BY snapshot, block_id
),
m AS (
    SELECT v.snapshot, v.block_id,
           max(CAST(v.n AS DOUBLE) / b.n_networks) AS top_vendor_share,
           sum((CAST(v.n AS DOUBLE) / b.n_networks) * (CAST(v.n AS DOUBLE) / b.n_networks)) AS vendor_hhi,
           -sum((CAST(v.n AS DOUBLE) / b.n_networks) * ln(CAST(v.n AS DOUBLE) / b.n_networks)) + 0.0 AS vendor_entropy,
           max(v.n) FILTER (WHERE v.vendor = 'Cisco Systems, Inc') AS focus_n
    FROM v JOIN b USING (snapshot, block_id)
    GROUP BY v.snapshot, v.block_id
),
r AS (
    SELECT m.snapshot, m.block_id, count(*) FILTER (WHERE v.n > m.focus_n) AS above
    FROM m JOIN v USING (snapshot, block_id) GROUP BY m.snapshot, m.block_id
)
SELECT CAST(b.snapshot AS INTEGER) AS snapshot, b.block_id, b.n_networks, b.n_vendors, b.n_ouis, b.n_tracked,
       CAST(b.n_tracked AS DOUBLE) / b.n_networks AS tracked_share,
       m.top_vendor_share, m.vendor_hhi, m.vendor_entropy,
       CASE WHEN m.focus_n IS NOT NULL THEN CAST(r.above + 1 AS INTEGER) END AS focus_rank
FROM b JOIN m USING (snapshot, block_id) JOIN r USING (snapshot, block_id)
