SELECT side, id, block_id,
       floor((q2019_Arris_Group_Scaled) * 10000 + 0.5) / 10000 AS q2019_Arris_Group_Scaled,
       floor((q2019_Cisco_Systems_Inc_Scaled) * 10000 + 0.5) / 10000 AS q2019_Cisco_Systems_Inc_Scaled,
       floor((q2019_Technicolor_Scaled) * 10000 + 0.5) / 10000 AS q2019_Technicolor_Scaled,
       floor((p2019_ARRIS_Group_Scaled) * 10000 + 0.5) / 10000 AS p2019_ARRIS_Group_Scaled,
       floor((p2019_Cisco_Systems_Inc_Scaled) * 10000 + 0.5) / 10000 AS p2019_Cisco_Systems_Inc_Scaled,
       floor((p2019_Technicolor_Scaled) * 10000 + 0.5) / 10000 AS p2019_Technicolor_Scaled,
       floor((q2018_Arris_Group_Scaled) * 10000 + 0.5) / 10000 AS q2018_Arris_Group_Scaled,
       floor((q2018_Cisco_Systems_Inc_Scaled) * 10000 + 0.5) / 10000 AS q2018_Cisco_Systems_Inc_Scaled,
       floor((q2018_Technicolor_Scaled) * 10000 + 0.5) / 10000 AS q2018_Technicolor_Scaled,
       floor((p2018_ARRIS_Group_Scaled) * 10000 + 0.5) / 10000 AS p2018_ARRIS_Group_Scaled,
       floor((p2018_Cisco_Systems_Inc_Scaled) * 10000 + 0.5) / 10000 AS p2018_Cisco_Systems_Inc_Scaled,
       floor((p2018_Technicolor_Scaled) * 10000 + 0.5) / 10000 AS p2018_Technicolor_Scaled,
       floor((difq_ARRIS_Group_Scaled) * 10000 + 0.5) / 10000 AS difq_ARRIS_Group_Scaled,
       floor((difq_Cisco_Systems_Inc_Scaled) * 10000 + 0.5) / 10000 AS difq_Cisco_Systems_Inc_Scaled,
       floor((difq_Technicolor_Scaled) * 10000 + 0.5) / 10000 AS difq_Technicolor_Scaled,
       floor((difp_ARRIS_Group_Scaled) * 10000 + 0.5) / 10000 AS difp_ARRIS_Group_Scaled,
       floor((difp_Cisco_Systems_Inc_Scaled) * 10000 + 0.5) / 10000 AS difp_Cisco_Systems_Inc_Scaled,
       floor((difp_Technicolor_Scaled) * 10000 + 0.5) / 10000 AS difp_Technicolor_Scaled
FROM ({minmax_scale})
