WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
t AS (
  SELECT DISTINCT id_str, CAST(created_at AS DATE) AS day, lower(tag) AS hashtag
  FROM d, unnest(regexp_extract_all(text, '(?:^|[^\pL\pN_])#([\pL\pN_]+)', 1)) AS u(tag)),
c AS (SELECT day, hashtag, count(*) AS statuses FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY statuses DESC, hashtag) AS rank
      FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, statuses FROM r WHERE rank <= 10
