SELECT side, coalesce(id, 0) AS id, oui, nic, vendor, coalesce(block_id, 0) AS block_id, commune,
       coalesce(zone, 0) AS zone, coalesce(block, 0) AS block, wkt,
       coalesce(q2019_Arris_Group, 0) AS q2019_Arris_Group,
       coalesce(q2019_Cisco_Systems_Inc, 0) AS q2019_Cisco_Systems_Inc,
       coalesce(q2019_Technicolor, 0) AS q2019_Technicolor,
       coalesce(p2019_ARRIS_Group, 0.0) AS p2019_ARRIS_Group,
       coalesce(p2019_Cisco_Systems_Inc, 0.0) AS p2019_Cisco_Systems_Inc,
       coalesce(p2019_Technicolor, 0.0) AS p2019_Technicolor,
       coalesce(q2018_Arris_Group, 0) AS q2018_Arris_Group,
       coalesce(q2018_Cisco_Systems_Inc, 0) AS q2018_Cisco_Systems_Inc,
       coalesce(q2018_Technicolor, 0) AS q2018_Technicolor,
       coalesce(p2018_ARRIS_Group, 0.0) AS p2018_ARRIS_Group,
       coalesce(p2018_Cisco_Systems_Inc, 0.0) AS p2018_Cisco_Systems_Inc,
       coalesce(p2018_Technicolor, 0.0) AS p2018_Technicolor
FROM ({union_by_name})
