SELECT side, id, block_id, vendor, q2019_Arris_Group, q2019_Cisco_Systems_Inc, q2019_Technicolor
FROM ({row_differences})
