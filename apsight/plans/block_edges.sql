-- Census blocks with geometry: closed rings, bounding box and the edge list.
SELECT block_id, commune, commune_code, zone, block, min_x, max_x, min_y, max_y, edges
FROM (
    SELECT block_id, commune, commune_code, zone, block,
           list_min(list_transform(flatten(rings), lambda p: p.x)) AS min_x,
           list_max(list_transform(flatten(rings), lambda p: p.x)) AS max_x,
           list_min(list_transform(flatten(rings), lambda p: p.y)) AS min_y,
           list_max(list_transform(flatten(rings), lambda p: p.y)) AS max_y,
           flatten(list_transform(rings, lambda r: list_transform(range(1, len(r)),
               lambda i: {'ax': r[i].x, 'ay': r[i].y, 'bx': r[i + 1].x, 'by': r[i + 1].y}))) AS edges
    FROM (
        SELECT manzent AS block_id, trim(des_comu) AS commune, comuna AS commune_code,
               cod_zon AS zone, cod_ent AS block,
               list_transform(rings, lambda r: CASE WHEN len(r) > 0 AND r[1] <> r[len(r)]
                                                  THEN list_append(r, r[1]) ELSE r END) AS rings
        FROM census_blocks
        WHERE rings IS NOT NULL AND len(rings) >= 1
    )
)
