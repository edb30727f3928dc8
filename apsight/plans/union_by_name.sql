SELECT 2019 AS side, id, oui, nic, vendor, block_id, commune, zone, block, wkt,
       q2019_Arris_Group, q2019_Cisco_Systems_Inc, q2019_Technicolor,
       p2019_ARRIS_Group, p2019_Cisco_Systems_Inc, p2019_Technicolor,
       NULL::BIGINT AS q2018_Arris_Group, NULL::BIGINT AS q2018_Cisco_Systems_Inc, NULL::BIGINT AS q2018_Technicolor,
       NULL::DOUBLE AS p2018_ARRIS_Group, NULL::DOUBLE AS p2018_Cisco_Systems_Inc, NULL::DOUBLE AS p2018_Technicolor
FROM ({snapshot_except})
UNION ALL
SELECT 2018, id, oui, nic, vendor, block_id, commune, zone, block, wkt,
       NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       q2018_Arris_Group, q2018_Cisco_Systems_Inc, q2018_Technicolor,
       p2018_ARRIS_Group, p2018_Cisco_Systems_Inc, p2018_Technicolor
FROM ({snapshot_features_2018})
