SELECT snapshot, CAST(sum(q_ARRIS_Group) AS BIGINT) AS n_arris,
       CAST(sum(q_Cisco_Systems_Inc) AS BIGINT) AS n_cisco,
       CAST(sum(q_Technicolor) AS BIGINT) AS n_technicolor,
       CAST(sum(q_ARRIS_Group) + sum(q_Cisco_Systems_Inc) + sum(q_Technicolor) AS BIGINT) AS n_tracked
FROM ({vendor_flags})
GROUP BY snapshot
