WITH a AS (
  SELECT "user".id_str AS user_id, id_str, min(created_at) AS created_at
  FROM statuses GROUP BY 1, 2),
o AS (
  SELECT *, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id_str) AS prev
  FROM a),
f AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 1800000000
                 THEN 1 ELSE 0 END AS start
  FROM o),
s AS (
  SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY created_at, id_str
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f)
SELECT user_id, min(created_at) AS session_start,
       max(created_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS statuses
FROM s GROUP BY user_id, session
