WITH g AS (SELECT * FROM ({georeferenced_rows}) WHERE snapshot IN (2017, 2018)),
pb AS (
    SELECT block_id, bssid, max(CAST(snapshot = 2017 AS INTEGER)) AS in_b, max(CAST(snapshot = 2018 AS INTEGER)) AS in_a,
           max(CAST(vendor = 'Cisco Systems, Inc' AS INTEGER)) AS is_focus
    FROM g GROUP BY block_id, bssid
),
c AS (
    SELECT bssid, max(CAST(snapshot = 2017 AS INTEGER)) AS any_b, max(CAST(snapshot = 2018 AS INTEGER)) AS any_a
    FROM g GROUP BY bssid
),
j AS (SELECT * FROM pb JOIN c USING (bssid)),
a AS (
    SELECT block_id,
           count(*) FILTER (WHERE in_a = 1 AND in_b = 1) AS n_kept,
           count(*) FILTER (WHERE in_a = 1 AND any_b = 0) AS n_new,
           count(*) FILTER (WHERE in_a = 1 AND in_b = 0 AND any_b = 1) AS n_moved_in,
           count(*) FILTER (WHERE in_b = 1 AND any_a = 0) AS n_gone,
           count(*) FILTER (WHERE in_a = 1) AS na,
           count(*) FILTER (WHERE in_b = 1) AS nb,
           count(*) FILTER (WHERE in_a = 1 AND any_b = 0 AND is_focus = 1) AS focus_new,
           count(*) FILTER (WHERE in_b = 1 AND any_a = 0 AND is_focus = 1) AS focus_gone
    FROM j GROUP BY block_id
)
SELECT block_id, n_kept, n_new, n_moved_in, n_gone,
       CASE WHEN nb > 0 THEN CAST(n_new + n_gone AS DOUBLE) / nb END AS churn_rate,
       CASE WHEN nb > 0 THEN CAST(na - nb AS DOUBLE) / nb END AS growth_rate,
       focus_new, focus_gone
FROM a
