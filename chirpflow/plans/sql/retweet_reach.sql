WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
r AS (
  SELECT lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS source,
         "user".id_str AS user_id, "user".followers_count AS followers
  FROM d WHERE regexp_matches(text, '^RT @([A-Za-z0-9_]+):')),
p AS (SELECT source, user_id, count(*) AS n, max(followers) AS followers FROM r GROUP BY 1, 2)
SELECT source, sum(n) AS retweets, count(*) AS retweeters, sum(followers) AS audience
FROM p GROUP BY 1
