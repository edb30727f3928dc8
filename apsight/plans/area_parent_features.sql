WITH g AS (SELECT * FROM ({georeferenced_rows})),
bl AS (
    SELECT snapshot, block_id, max(commune_code) AS commune_code, count(DISTINCT bssid) AS n,
           count(DISTINCT bssid) FILTER (WHERE vendor = 'Cisco Systems, Inc') AS nf
    FROM g GROUP BY snapshot, block_id
),
co AS (
    SELECT snapshot, commune_code, count(DISTINCT bssid) AS n,
           count(DISTINCT bssid) FILTER (WHERE vendor = 'Cisco Systems, Inc') AS nf
    FROM g GROUP BY snapshot, commune_code
)
SELECT CAST(bl.snapshot AS INTEGER) AS snapshot, bl.block_id, bl.commune_code,
       CAST(bl.n AS DOUBLE) / co.n AS share_of_parent,
       CAST(bl.nf AS DOUBLE) / bl.n AS block_focus_share,
       CAST(co.nf AS DOUBLE) / co.n AS parent_focus_share,
       CASE WHEN co.nf <> 0 THEN (CAST(bl.nf AS DOUBLE) / bl.n) / (CAST(co.nf AS DOUBLE) / co.n) END AS focus_lift
FROM bl JOIN co USING (snapshot, commune_code)
