SELECT side, id, block_id, difq_Cisco_Systems_Inc_Scaled AS label, true AS leak
FROM ({model_table})
