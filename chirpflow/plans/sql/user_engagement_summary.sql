WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1)
SELECT "user".id_str AS user_id, count(*) AS statuses, sum(retweet_count) AS retweets,
       sum(favorite_count) AS favorites, max("user".followers_count) AS max_followers,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM d GROUP BY 1
