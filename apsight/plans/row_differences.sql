WITH s AS (SELECT * FROM ({fill_nulls})),
m AS (
    SELECT sum(q2018_Arris_Group + q2018_Cisco_Systems_Inc + q2018_Technicolor) AS m18,
           sum(q2019_Arris_Group + q2019_Cisco_Systems_Inc + q2019_Technicolor) AS m19
    FROM s
),
r AS (
    SELECT s.side, s.id, s.oui, s.nic, s.vendor, s.block_id, s.commune, s.zone, s.block, s.wkt,
           CAST(s.vendor = 'ARRIS Group, Inc.' AS BIGINT) AS q19a,
           CAST(s.vendor = 'Cisco Systems, Inc' AS BIGINT) AS q19c,
           CAST(s.vendor = 'Technicolor CH USA Inc.' AS BIGINT) AS q19t,
           s.q2018_Arris_Group, s.q2018_Cisco_Systems_Inc, s.q2018_Technicolor,
           CASE WHEN s.q2018_Arris_Group = 1 THEN CASE WHEN m.m18 > 0 THEN 1.0::DOUBLE / m.m18 END ELSE 0.0::DOUBLE END AS p18a,
           CASE WHEN s.q2018_Cisco_Systems_Inc = 1 THEN CASE WHEN m.m18 > 0 THEN 1.0::DOUBLE / m.m18 END ELSE 0.0::DOUBLE END AS p18c,
           CASE WHEN s.q2018_Technicolor = 1 THEN CASE WHEN m.m18 > 0 THEN 1.0::DOUBLE / m.m18 END ELSE 0.0::DOUBLE END AS p18t,
           m.m19
    FROM s, m
),
p AS (
    SELECT *,
           CASE WHEN q19a = 1 THEN CASE WHEN m19 > 0 THEN 1.0::DOUBLE / m19 END ELSE 0.0::DOUBLE END AS p19a,
           CASE WHEN q19c = 1 THEN CASE WHEN m19 > 0 THEN 1.0::DOUBLE / m19 END ELSE 0.0::DOUBLE END AS p19c,
           CASE WHEN q19t = 1 THEN CASE WHEN m19 > 0 THEN 1.0::DOUBLE / m19 END ELSE 0.0::DOUBLE END AS p19t
    FROM r
)
SELECT side, id, oui, nic, vendor, block_id, commune, zone, block, wkt,
       q19a AS q2019_Arris_Group, q19c AS q2019_Cisco_Systems_Inc, q19t AS q2019_Technicolor,
       p19a AS p2019_ARRIS_Group, p19c AS p2019_Cisco_Systems_Inc, p19t AS p2019_Technicolor,
       q2018_Arris_Group, q2018_Cisco_Systems_Inc, q2018_Technicolor,
       p18a AS p2018_ARRIS_Group, p18c AS p2018_Cisco_Systems_Inc, p18t AS p2018_Technicolor,
       CAST(q19a - q2018_Arris_Group AS DOUBLE) AS difq_ARRIS_Group,
       CAST(q19c - q2018_Cisco_Systems_Inc AS DOUBLE) AS difq_Cisco_Systems_Inc,
       CAST(q19t - q2018_Technicolor AS DOUBLE) AS difq_Technicolor,
       p19a - q2018_Arris_Group AS difp_ARRIS_Group,
       p19c - q2018_Cisco_Systems_Inc AS difp_Cisco_Systems_Inc,
       p19t - q2018_Technicolor AS difp_Technicolor
FROM p
