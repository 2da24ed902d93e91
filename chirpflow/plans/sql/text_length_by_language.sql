WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1)
SELECT lang, count(*) AS statuses, avg(length(text)) AS avg_chars,
       max(length(text)) AS max_chars, count(*) FILTER (WHERE text = '') AS empty
FROM d WHERE text IS NOT NULL GROUP BY 1
