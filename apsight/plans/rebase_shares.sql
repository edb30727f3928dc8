SELECT side, id, block_id, vendor, p2019_ARRIS_Group, p2019_Cisco_Systems_Inc, p2019_Technicolor,
       p2018_ARRIS_Group, p2018_Cisco_Systems_Inc, p2018_Technicolor
FROM ({row_differences})
