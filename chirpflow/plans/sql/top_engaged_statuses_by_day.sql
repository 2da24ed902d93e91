WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
r AS (
  SELECT CAST(created_at AS DATE) AS day, id_str, "user".id_str AS user_id,
         retweet_count + favorite_count AS engagement, text,
         row_number() OVER (PARTITION BY CAST(created_at AS DATE)
                            ORDER BY retweet_count + favorite_count DESC,
                                     CAST(id_str AS DECIMAL(38, 0))) AS rank
  FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, id_str, user_id, engagement, text
FROM r WHERE rank <= 10
