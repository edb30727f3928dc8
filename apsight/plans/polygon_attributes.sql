SELECT manzent AS block_id, des_comu AS commune, cod_zon AS zone, cod_ent AS block, rings FROM census_blocks
