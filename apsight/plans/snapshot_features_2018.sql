WITH f AS (
    SELECT id, oui, nic, vendor, block_id, commune, zone, block, wkt,
           CAST(vendor = 'ARRIS Group, Inc.' AS BIGINT) AS qa,
           CAST(vendor = 'Cisco Systems, Inc' AS BIGINT) AS qc,
           CAST(vendor = 'Technicolor CH USA Inc.' AS BIGINT) AS qt
    FROM ({georeferenced_rows})
    WHERE snapshot = 2018
),
n AS (SELECT coalesce(sum(qa + qc + qt), 0) AS n FROM f)
SELECT DISTINCT id, oui, nic, vendor, block_id, commune, zone, block, wkt,
       qa AS q2018_Arris_Group, qc AS q2018_Cisco_Systems_Inc, qt AS q2018_Technicolor,
       CASE WHEN qa = 1 THEN CASE WHEN n.n > 0 THEN 1.0::DOUBLE / n.n END ELSE 0.0::DOUBLE END AS p2018_ARRIS_Group,
       CASE WHEN qc = 1 THEN CASE WHEN n.n > 0 THEN 1.0::DOUBLE / n.n END ELSE 0.0::DOUBLE END AS p2018_Cisco_Systems_Inc,
       CASE WHEN qt = 1 THEN CASE WHEN n.n > 0 THEN 1.0::DOUBLE / n.n END ELSE 0.0::DOUBLE END AS p2018_Technicolor
FROM f, n
