WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
u AS (
  SELECT "user".id_str AS user_id, count(*) AS statuses,
         arg_max("user".screen_name, (created_at, CAST(id_str AS DECIMAL(38, 0)), id_str))
             AS screen_name
  FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY statuses DESC, user_id) AS INTEGER) AS rank,
       user_id, screen_name, statuses
FROM u ORDER BY statuses DESC, user_id LIMIT 20
