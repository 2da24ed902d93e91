WITH a AS (
  SELECT "user".id_str AS user_id,
         arg_max("user".location, (created_at, CAST(id_str AS DECIMAL(38, 0)), id_str)) AS loc
  FROM statuses GROUP BY 1),
n AS (
  SELECT nullif(lower(trim(regexp_replace(loc,
           '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
           ' ', 'g'))), '') AS location
  FROM a),
c AS (SELECT location, count(*) AS authors FROM n WHERE location IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY authors DESC, location) AS INTEGER) AS rank,
       location, authors
FROM c ORDER BY authors DESC, location LIMIT 50
