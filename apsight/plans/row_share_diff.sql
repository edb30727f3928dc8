SELECT side, id, block_id, vendor, difp_ARRIS_Group, difp_Cisco_Systems_Inc, difp_Technicolor
FROM ({row_differences})
