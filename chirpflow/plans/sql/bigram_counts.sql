WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
c0 AS (
  SELECT id_str,
         regexp_extract_all(lower(trim(regexp_replace(regexp_replace(regexp_replace(
             nullif(text, ''), '[^\x00-\x7F]', '', 'g'),
             '@[A-Za-z0-9]+|[^0-9A-Za-z \t] {33}|\w+://[^\x09-\x0D\x1C-\x20]+', ' ', 'g'),
             '[\x09-\x0D\x1C-\x20]+', ' ', 'g'), ' ')), '[a-z]+(?:''[a-z]+)?') AS toks
  FROM d),
b AS (
  SELECT toks[i] AS first, toks[i + 1] AS second
  FROM c0, range(1, CAST(len(toks) AS BIGINT)) AS r(i))
SELECT first, second, count(*) AS occurrences FROM b GROUP BY 1, 2 HAVING count(*) >= 5
