WITH a AS (
  SELECT "user".id_str AS user_id, id_str, min(created_at) AS created_at
  FROM statuses GROUP BY 1, 2),
c AS (
  SELECT user_id, created_at,
         count(*) OVER (PARTITION BY user_id ORDER BY created_at
                        RANGE BETWEEN CURRENT ROW AND INTERVAL 599999999 MICROSECONDS FOLLOWING)
             AS n
  FROM a)
SELECT user_id, max(n) AS burst, arg_min(created_at, (-n, created_at)) AS first_burst_start
FROM c GROUP BY 1 HAVING max(n) >= 20
