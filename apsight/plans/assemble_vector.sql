SELECT side, id, block_id,
       [q2019_Arris_Group_Scaled, q2019_Cisco_Systems_Inc_Scaled, q2019_Technicolor_Scaled, p2019_ARRIS_Group_Scaled, p2019_Cisco_Systems_Inc_Scaled, p2019_Technicolor_Scaled, q2018_Arris_Group_Scaled, q2018_Cisco_Systems_Inc_Scaled, q2018_Technicolor_Scaled, p2018_ARRIS_Group_Scaled, p2018_Cisco_Systems_Inc_Scaled, p2018_Technicolor_Scaled, difq_Technicolor_Scaled, difp_ARRIS_Group_Scaled, difp_Cisco_Systems_Inc_Scaled, difp_Technicolor_Scaled, difq_ARRIS_Group_Scaled, ComunaIndex_Scaled, geoIndex_Scaled, FabIndex_Scaled, Zona_Censal_Scaled, Manzana_Censal_Scaled]::DOUBLE[] AS features,
       CAST(difq_Cisco_Systems_Inc_Scaled AS DOUBLE) AS label
FROM ({model_table})
WHERE q2019_Arris_Group_Scaled IS NOT NULL AND q2019_Cisco_Systems_Inc_Scaled IS NOT NULL AND q2019_Technicolor_Scaled IS NOT NULL AND p2019_ARRIS_Group_Scaled IS NOT NULL AND p2019_Cisco_Systems_Inc_Scaled IS NOT NULL AND p2019_Technicolor_Scaled IS NOT NULL AND q2018_Arris_Group_Scaled IS NOT NULL AND q2018_Cisco_Systems_Inc_Scaled IS NOT NULL AND q2018_Technicolor_Scaled IS NOT NULL AND p2018_ARRIS_Group_Scaled IS NOT NULL AND p2018_Cisco_Systems_Inc_Scaled IS NOT NULL AND p2018_Technicolor_Scaled IS NOT NULL AND difq_Technicolor_Scaled IS NOT NULL AND difp_ARRIS_Group_Scaled IS NOT NULL AND difp_Cisco_Systems_Inc_Scaled IS NOT NULL AND difp_Technicolor_Scaled IS NOT NULL AND difq_ARRIS_Group_Scaled IS NOT NULL AND ComunaIndex_Scaled IS NOT NULL AND geoIndex_Scaled IS NOT NULL AND FabIndex_Scaled IS NOT NULL AND Zona_Censal_Scaled IS NOT NULL AND Manzana_Censal_Scaled IS NOT NULL
