WITH o AS (
  SELECT "user".id_str AS user_id, "user".followers_count AS f,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY "user".id_str) AS n,
         last_value("user".followers_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND UNBOUNDED FOLLOWING) AS last_f
  FROM statuses WHERE "user".followers_count IS NOT NULL
  WINDOW w AS (PARTITION BY "user".id_str
               ORDER BY created_at, collected_at, CAST(id_str AS DECIMAL(38, 0)), id_str))
SELECT user_id, n AS observations, f AS first_followers, last_f AS last_followers,
       last_f - f AS change
FROM o WHERE rn = 1 AND n >= 2
