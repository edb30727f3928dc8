WITH g AS (SELECT * FROM ({georeferenced_rows}) WHERE snapshot IN (2018, 2019)),
d AS (
    SELECT bssid, max(vendor) AS vendor,
           list_sort(list_distinct(list(block_id) FILTER (WHERE snapshot = 2018))) AS blocks_2018,
           list_sort(list_distinct(list(block_id) FILTER (WHERE snapshot = 2019))) AS blocks_2019
    FROM g GROUP BY bssid
)
SELECT bssid, vendor, blocks_2018, blocks_2019
FROM d
WHERE len(blocks_2018) > 0 AND len(blocks_2019) > 0 AND blocks_2018 <> blocks_2019
