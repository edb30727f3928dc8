SELECT manzent, region, des_regi, provincia, des_prov, comuna, des_comu, cod_dis, cod_zon, cod_ent, rings
FROM census_blocks
