WITH r AS (
  SELECT "user".id_str AS user_id, created_at, id_str, collected_at,
         "user".screen_name AS sn, "user".location AS loc, "user".description AS de
  FROM statuses),
o AS (
  SELECT *, lag(sn) OVER w AS psn, lag(loc) OVER w AS ploc, lag(de) OVER w AS pde,
         row_number() OVER w AS rn
  FROM r
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id_str, collected_at,
               sn NULLS FIRST, loc NULLS FIRST, de NULLS FIRST)),
f AS (
  SELECT *, CASE WHEN rn = 1 OR psn IS DISTINCT FROM sn OR ploc IS DISTINCT FROM loc
                      OR pde IS DISTINCT FROM de THEN 1 ELSE 0 END AS chg
  FROM o),
v AS (
  SELECT *, sum(chg) OVER (PARTITION BY user_id ORDER BY created_at, id_str, collected_at,
                           sn NULLS FIRST, loc NULLS FIRST, de NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM f),
g AS (
  SELECT user_id, CAST(version AS INTEGER) AS version, any_value(sn) AS screen_name,
         any_value(loc) AS location, any_value(de) AS description,
         min(created_at) AS valid_from, count(*) AS statuses
  FROM v GROUP BY 1, 2)
SELECT user_id, version, screen_name, location, description, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, statuses
FROM g
