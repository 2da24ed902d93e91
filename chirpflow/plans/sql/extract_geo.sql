SELECT id_str,
       coordinates.coordinates[1] AS longitude,
       coordinates.coordinates[2] AS latitude
FROM statuses
