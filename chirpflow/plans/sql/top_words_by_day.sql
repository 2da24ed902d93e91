WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
c0 AS (
  SELECT id_str, created_at,
         trim(regexp_replace(regexp_replace(regexp_replace(nullif(text, ''), '[^\x00-\x7F]', '', 'g'),
              '@[A-Za-z0-9]+|[^0-9A-Za-z \t] {33}|\w+://[^\x09-\x0D\x1C-\x20]+', ' ', 'g'),
              '[\x09-\x0D\x1C-\x20]+', ' ', 'g'), ' ') AS cleaned
  FROM d),
w AS (
  SELECT CAST(created_at AS DATE) AS day, word
  FROM c0, unnest(regexp_extract_all(lower(cleaned), '[a-z]+(?:''[a-z]+)?')) AS u(word)
  WHERE length(word) >= 3),
c AS (SELECT day, word, count(*) AS occurrences FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY occurrences DESC, word) AS rank
      FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, word, occurrences FROM r WHERE rank <= 20
