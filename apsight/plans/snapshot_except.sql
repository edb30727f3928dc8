SELECT * FROM ({snapshot_features_2019})
EXCEPT
SELECT * FROM ({snapshot_features_2018})
