WITH d AS (SELECT * FROM ({row_differences})),
ci AS (SELECT commune AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, commune ASC) - 1 AS DOUBLE) AS i
       FROM d WHERE commune IS NOT NULL GROUP BY commune),
gi AS (SELECT wkt AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, wkt ASC) - 1 AS DOUBLE) AS i
       FROM d WHERE wkt IS NOT NULL GROUP BY wkt),
fi AS (SELECT oui AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, oui ASC) - 1 AS DOUBLE) AS i
       FROM d WHERE oui IS NOT NULL GROUP BY oui)
SELECT d.side, d.id, d.block_id, d.commune, d.wkt, d.oui,
       ci.i AS ComunaIndex, gi.i AS geoIndex, fi.i AS FabIndex
FROM d LEFT JOIN ci ON d.commune = ci.v LEFT JOIN gi ON d.wkt = gi.v LEFT JOIN fi ON d.oui = fi.v
