SELECT side, id, block_id, vendor, difq_ARRIS_Group, difq_Cisco_Systems_Inc, difq_Technicolor
FROM ({row_differences})
