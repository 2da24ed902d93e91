SELECT id_str, created_at, coordinates.coordinates[1] AS longitude,
       coordinates.coordinates[2] AS latitude
FROM statuses
WHERE coordinates.coordinates[1] BETWEEN -79.1 AND -66.8
  AND coordinates.coordinates[2] BETWEEN -4.3 AND 12.5
