SELECT f.snapshot, f.id, f.block_id, f.vendor,
       CASE WHEN f.q_ARRIS_Group = 1 THEN CASE WHEN t.n_tracked > 0 THEN 1.0::DOUBLE / t.n_tracked END ELSE 0.0::DOUBLE END AS p_ARRIS_Group,
       CASE WHEN f.q_Cisco_Systems_Inc = 1 THEN CASE WHEN t.n_tracked > 0 THEN 1.0::DOUBLE / t.n_tracked END ELSE 0.0::DOUBLE END AS p_Cisco_Systems_Inc,
       CASE WHEN f.q_Technicolor = 1 THEN CASE WHEN t.n_tracked > 0 THEN 1.0::DOUBLE / t.n_tracked END ELSE 0.0::DOUBLE END AS p_Technicolor
FROM ({vendor_flags}) f JOIN ({tracked_total}) t USING (snapshot)
