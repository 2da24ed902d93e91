WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
m AS (
  SELECT DISTINCT id_str, "user".id_str AS user_id, lower(name) AS account
  FROM d, unnest(regexp_extract_all(text, '(?:^|[^\pL\pN_])@([A-Za-z0-9_]+)', 1)) AS u(name)),
c AS (SELECT account, count(*) AS statuses, count(DISTINCT user_id) AS authors
      FROM m GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY statuses DESC, account) AS INTEGER) AS rank,
       account, statuses, authors
FROM c ORDER BY statuses DESC, account LIMIT 50
