SELECT side, id, block_id,
       CASE WHEN max(CAST(q2019_Arris_Group AS DOUBLE)) OVER () = min(CAST(q2019_Arris_Group AS DOUBLE)) OVER () THEN CASE WHEN q2019_Arris_Group IS NOT NULL THEN 0.5 END ELSE (CAST(q2019_Arris_Group AS DOUBLE) - min(CAST(q2019_Arris_Group AS DOUBLE)) OVER ()) / (max(CAST(q2019_Arris_Group AS DOUBLE)) OVER () - min(CAST(q2019_Arris_Group AS DOUBLE)) OVER ()) END AS q2019_Arris_Group_Scaled,
       CASE WHEN max(CAST(q2019_Cisco_Systems_Inc AS DOUBLE)) OVER () = min(CAST(q2019_Cisco_Systems_Inc AS DOUBLE)) OVER () THEN CASE WHEN q2019_Cisco_Systems_Inc IS NOT NULL THEN 0.5 END ELSE (CAST(q2019_Cisco_Systems_Inc AS DOUBLE) - min(CAST(q2019_Cisco_Systems_Inc AS DOUBLE)) OVER ()) / (max(CAST(q2019_Cisco_Systems_Inc AS DOUBLE)) OVER () - min(CAST(q2019_Cisco_Systems_Inc AS DOUBLE)) OVER ()) END AS q2019_Cisco_Systems_Inc_Scaled,
       CASE WHEN max(CAST(q2019_Technicolor AS DOUBLE)) OVER () = min(CAST(q2019_Technicolor AS DOUBLE)) OVER () THEN CASE WHEN q2019_Technicolor IS NOT NULL THEN 0.5 END ELSE (CAST(q2019_Technicolor AS DOUBLE) - min(CAST(q2019_Technicolor AS DOUBLE)) OVER ()) / (max(CAST(q2019_Technicolor AS DOUBLE)) OVER () - min(CAST(q2019_Technicolor AS DOUBLE)) OVER ()) END AS q2019_Technicolor_Scaled,
       CASE WHEN max(CAST(p2019_ARRIS_Group AS DOUBLE)) OVER () = min(CAST(p2019_ARRIS_Group AS DOUBLE)) OVER () THEN CASE WHEN p2019_ARRIS_Group IS NOT NULL THEN 0.5 END ELSE (CAST(p2019_ARRIS_Group AS DOUBLE) - min(CAST(p2019_ARRIS_Group AS DOUBLE)) OVER ()) / (max(CAST(p2019_ARRIS_Group AS DOUBLE)) OVER () - min(CAST(p2019_ARRIS_Group AS DOUBLE)) OVER ()) END AS p2019_ARRIS_Group_Scaled,
       CASE WHEN max(CAST(p2019_Cisco_Systems_Inc AS DOUBLE)) OVER () = min(CAST(p2019_Cisco_Systems_Inc AS DOUBLE)) OVER () THEN CASE WHEN p2019_Cisco_Systems_Inc IS NOT NULL THEN 0.5 END ELSE (CAST(p2019_Cisco_Systems_Inc AS DOUBLE) - min(CAST(p2019_Cisco_Systems_Inc AS DOUBLE)) OVER ()) / (max(CAST(p2019_Cisco_Systems_Inc AS DOUBLE)) OVER () - min(CAST(p2019_Cisco_Systems_Inc AS DOUBLE)) OVER ()) END AS p2019_Cisco_Systems_Inc_Scaled,
       CASE WHEN max(CAST(p2019_Technicolor AS DOUBLE)) OVER () = min(CAST(p2019_Technicolor AS DOUBLE)) OVER () THEN CASE WHEN p2019_Technicolor IS NOT NULL THEN 0.5 END ELSE (CAST(p2019_Technicolor AS DOUBLE) - min(CAST(p2019_Technicolor AS DOUBLE)) OVER ()) / (max(CAST(p2019_Technicolor AS DOUBLE)) OVER () - min(CAST(p2019_Technicolor AS DOUBLE)) OVER ()) END AS p2019_Technicolor_Scaled,
       CASE WHEN max(CAST(q2018_Arris_Group AS DOUBLE)) OVER () = min(CAST(q2018_Arris_Group AS DOUBLE)) OVER () THEN CASE WHEN q2018_Arris_Group IS NOT NULL THEN 0.5 END ELSE (CAST(q2018_Arris_Group AS DOUBLE) - min(CAST(q2018_Arris_Group AS DOUBLE)) OVER ()) / (max(CAST(q2018_Arris_Group AS DOUBLE)) OVER () - min(CAST(q2018_Arris_Group AS DOUBLE)) OVER ()) END AS q2018_Arris_Group_Scaled,
       CASE WHEN max(CAST(q2018_Cisco_Systems_Inc AS DOUBLE)) OVER () = min(CAST(q2018_Cisco_Systems_Inc AS DOUBLE)) OVER () THEN CASE WHEN q2018_Cisco_Systems_Inc IS NOT NULL THEN 0.5 END ELSE (CAST(q2018_Cisco_Systems_Inc AS DOUBLE) - min(CAST(q2018_Cisco_Systems_Inc AS DOUBLE)) OVER ()) / (max(CAST(q2018_Cisco_Systems_Inc AS DOUBLE)) OVER () - min(CAST(q2018_Cisco_Systems_Inc AS DOUBLE)) OVER ()) END AS q2018_Cisco_Systems_Inc_Scaled,
       CASE WHEN max(CAST(q2018_Technicolor AS DOUBLE)) OVER () = min(CAST(q2018_Technicolor AS DOUBLE)) OVER () THEN CASE WHEN q2018_Technicolor IS NOT NULL THEN 0.5 END ELSE (CAST(q2018_Technicolor AS DOUBLE) - min(CAST(q2018_Technicolor AS DOUBLE)) OVER ()) / (max(CAST(q2018_Technicolor AS DOUBLE)) OVER () - min(CAST(q2018_Technicolor AS DOUBLE)) OVER ()) END AS q2018_Technicolor_Scaled,
       CASE WHEN max(CAST(p2018_ARRIS_Group AS DOUBLE)) OVER () = min(CAST(p2018_ARRIS_Group AS DOUBLE)) OVER () THEN CASE WHEN p2018_ARRIS_Group IS NOT NULL THEN 0.5 END ELSE (CAST(p2018_ARRIS_Group AS DOUBLE) - min(CAST(p2018_ARRIS_Group AS DOUBLE)) OVER ()) / (max(CAST(p2018_ARRIS_Group AS DOUBLE)) OVER () - min(CAST(p2018_ARRIS_Group AS DOUBLE)) OVER ()) END AS p2018_ARRIS_Group_Scaled,
       CASE WHEN max(CAST(p2018_Cisco_Systems_Inc AS DOUBLE)) OVER () = min(CAST(p2018_Cisco_Systems_Inc AS DOUBLE)) OVER () THEN CASE WHEN p2018_Cisco_Systems_Inc IS NOT NULL THEN 0.5 END ELSE (CAST(p2018_Cisco_Systems_Inc AS DOUBLE) - min(CAST(p2018_Cisco_Systems_Inc AS DOUBLE)) OVER ()) / (max(CAST(p2018_Cisco_Systems_Inc AS DOUBLE)) OVER () - min(CAST(p2018_Cisco_Systems_Inc AS DOUBLE)) OVER ()) END AS p2018_Cisco_Systems_Inc_Scaled,
       CASE WHEN max(CAST(p2018_Technicolor AS DOUBLE)) OVER () = min(CAST(p2018_Technicolor AS DOUBLE)) OVER () THEN CASE WHEN p2018_Technicolor IS NOT NULL THEN 0.5 END ELSE (CAST(p2018_Technicolor AS DOUBLE) - min(CAST(p2018_Technicolor AS DOUBLE)) OVER ()) / (max(CAST(p2018_Technicolor AS DOUBLE)) OVER () - min(CAST(p2018_Technicolor AS DOUBLE)) OVER ()) END AS p2018_Technicolor_Scaled,
       CASE WHEN max(CAST(difq_ARRIS_Group AS DOUBLE)) OVER () = min(CAST(difq_ARRIS_Group AS DOUBLE)) OVER () THEN CASE WHEN difq_ARRIS_Group IS NOT NULL THEN 0.5 END ELSE (CAST(difq_ARRIS_Group AS DOUBLE) - min(CAST(difq_ARRIS_Group AS DOUBLE)) OVER ()) / (max(CAST(difq_ARRIS_Group AS DOUBLE)) OVER () - min(CAST(difq_ARRIS_Group AS DOUBLE)) OVER ()) END AS difq_ARRIS_Group_Scaled,
       CASE WHEN max(CAST(difq_Cisco_Systems_Inc AS DOUBLE)) OVER () = min(CAST(difq_Cisco_Systems_Inc AS DOUBLE)) OVER () THEN CASE WHEN difq_Cisco_Systems_Inc IS NOT NULL THEN 0.5 END ELSE (CAST(difq_Cisco_Systems_Inc AS DOUBLE) - min(CAST(difq_Cisco_Systems_Inc AS DOUBLE)) OVER ()) / (max(CAST(difq_Cisco_Systems_Inc AS DOUBLE)) OVER () - min(CAST(difq_Cisco_Systems_Inc AS DOUBLE)) OVER ()) END AS difq_Cisco_Systems_Inc_Scaled,
       CASE WHEN max(CAST(difq_Technicolor AS DOUBLE)) OVER () = min(CAST(difq_Technicolor AS DOUBLE)) OVER () THEN CASE WHEN difq_Technicolor IS NOT NULL THEN 0.5 END ELSE (CAST(difq_Technicolor AS DOUBLE) - min(CAST(difq_Technicolor AS DOUBLE)) OVER ()) / (max(CAST(difq_Technicolor AS DOUBLE)) OVER () - min(CAST(difq_Technicolor AS DOUBLE)) OVER ()) END AS difq_Technicolor_Scaled,
       CASE WHEN max(CAST(difp_ARRIS_Group AS DOUBLE)) OVER () = min(CAST(difp_ARRIS_Group AS DOUBLE)) OVER () THEN CASE WHEN difp_ARRIS_Group IS NOT NULL THEN 0.5 END ELSE (CAST(difp_ARRIS_Group AS DOUBLE) - min(CAST(difp_ARRIS_Group AS DOUBLE)) OVER ()) / (max(CAST(difp_ARRIS_Group AS DOUBLE)) OVER () - min(CAST(difp_ARRIS_Group AS DOUBLE)) OVER ()) END AS difp_ARRIS_Group_Scaled,
       CASE WHEN max(CAST(difp_Cisco_Systems_Inc AS DOUBLE)) OVER () = min(CAST(difp_Cisco_Systems_Inc AS DOUBLE)) OVER () THEN CASE WHEN difp_Cisco_Systems_Inc IS NOT NULL THEN 0.5 END ELSE (CAST(difp_Cisco_Systems_Inc AS DOUBLE) - min(CAST(difp_Cisco_Systems_Inc AS DOUBLE)) OVER ()) / (max(CAST(difp_Cisco_Systems_Inc AS DOUBLE)) OVER () - min(CAST(difp_Cisco_Systems_Inc AS DOUBLE)) OVER ()) END AS difp_Cisco_Systems_Inc_Scaled,
       CASE WHEN max(CAST(difp_Technicolor AS DOUBLE)) OVER () = min(CAST(difp_Technicolor AS DOUBLE)) OVER () THEN CASE WHEN difp_Technicolor IS NOT NULL THEN 0.5 END ELSE (CAST(difp_Technicolor AS DOUBLE) - min(CAST(difp_Technicolor AS DOUBLE)) OVER ()) / (max(CAST(difp_Technicolor AS DOUBLE)) OVER () - min(CAST(difp_Technicolor AS DOUBLE)) OVER ()) END AS difp_Technicolor_Scaled
FROM ({row_differences}) d
