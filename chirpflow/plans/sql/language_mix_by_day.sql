WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
c AS (SELECT CAST(created_at AS DATE) AS day, lang, count(*) AS statuses FROM d GROUP BY 1, 2)
SELECT day, lang, statuses, statuses / sum(statuses) OVER (PARTITION BY day) AS share FROM c
