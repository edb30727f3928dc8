SELECT CAST(snapshot AS INTEGER) AS snapshot, id, block_id, vendor,
       CAST(vendor = 'ARRIS Group, Inc.' AS BIGINT) AS q_ARRIS_Group,
       CAST(vendor = 'Cisco Systems, Inc' AS BIGINT) AS q_Cisco_Systems_Inc,
       CAST(vendor = 'Technicolor CH USA Inc.' AS BIGINT) AS q_Technicolor
FROM ({georeferenced_rows})
