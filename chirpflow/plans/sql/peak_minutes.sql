WITH k AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')
             AS window_start
  FROM statuses
  WHERE lang = 'es' AND regexp_matches(text, '(?i)(^|[^\pL\pN_])(colombia)($|[^\pL\pN_])')),
c AS (SELECT window_start, count(*) AS statuses FROM k GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY statuses DESC, window_start) AS INTEGER) AS rank,
       window_start, statuses
FROM c ORDER BY statuses DESC, window_start LIMIT 10
