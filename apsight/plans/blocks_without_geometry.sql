SELECT manzent AS block_id, comuna AS commune_code, cod_zon AS zone, cod_ent AS block
FROM census_blocks WHERE rings IS NULL OR len(rings) = 0
