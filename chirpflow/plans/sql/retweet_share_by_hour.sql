WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1)
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS statuses,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) AS rt_text,
       count(*) FILTER (WHERE retweeted) AS rt_flag,
       (count(*) FILTER (WHERE starts_with(text, 'RT @'))) / count(*) AS rt_share
FROM d GROUP BY 1
