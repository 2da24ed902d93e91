SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_str
                               ORDER BY collected_at DESC, retweet_count DESC,
                                        favorite_count DESC, text DESC NULLS LAST,
                                        lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM statuses)
WHERE rn = 1
