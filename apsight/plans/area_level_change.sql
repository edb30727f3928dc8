WITH r AS (SELECT * FROM ({area_rollup}) WHERE snapshot IN (2018, 2019)),
p AS (
    SELECT level, commune_code, zone, block_id, vendor,
           coalesce(sum(n_networks) FILTER (WHERE snapshot = 2018), 0) AS n_before,
           coalesce(sum(n_networks) FILTER (WHERE snapshot = 2019), 0) AS n_after
    FROM r GROUP BY level, commune_code, zone, block_id, vendor
),
t AS (
    SELECT *,
           sum(n_before) OVER (PARTITION BY level, commune_code, zone, block_id) AS total_before,
           sum(n_after) OVER (PARTITION BY level, commune_code, zone, block_id) AS total_after
    FROM p
)
SELECT level, commune_code, zone, block_id, vendor,
       CAST(n_before AS BIGINT) AS n_before, CAST(n_after AS BIGINT) AS n_after,
       CAST(total_before AS BIGINT) AS total_before, CAST(total_after AS BIGINT) AS total_after,
       CASE WHEN total_before > 0 THEN CAST(n_before AS DOUBLE) / total_before END AS share_before,
       CASE WHEN total_after > 0 THEN CAST(n_after AS DOUBLE) / total_after END AS share_after,
       CAST(n_after - n_before AS BIGINT) AS count_change,
       CASE WHEN total_after > 0 THEN CAST(n_after AS DOUBLE) / total_after END
         - CASE WHEN total_before > 0 THEN CAST(n_before AS DOUBLE) / total_before END AS share_change
FROM t
