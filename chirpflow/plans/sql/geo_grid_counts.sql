WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str
                                 ORDER BY collected_at DESC, retweet_count DESC,
                                          favorite_count DESC, text DESC NULLS LAST,
                                          lang DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses) WHERE rn = 1),
lex0 AS (
  SELECT regexp_replace(lower(word), '[^\x00-\x7F]', '', 'g') AS token, word, kind,
         polarity, subjectivity, intensity
  FROM lexicon),
lex AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token
                                 ORDER BY (token <> lower(word)), word) AS rn
    FROM lex0 WHERE token <> '') WHERE rn = 1),
s AS (
  SELECT row_number() OVER () AS rid, id_str, created_at, text AS raw_text,
         coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat,
         trim(regexp_replace(regexp_replace(regexp_replace(nullif(text, ''), '[^\x00-\x7F]', '', 'g'),
              '@[A-Za-z0-9]+|[^0-9A-Za-z \t] {33}|\w+://[^\x09-\x0D\x1C-\x20]+', ' ', 'g'),
              '[\x09-\x0D\x1C-\x20]+', ' ', 'g'), ' ') AS cleaned
  FROM d),
t AS (
  SELECT rid, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
  FROM (SELECT rid, regexp_extract_all(lower(cleaned), '[a-z]+(?:''[a-z]+)?') AS toks FROM s)),
e AS (
  SELECT t.rid, t.pos, l.kind, l.polarity, l.subjectivity, l.intensity
  FROM t LEFT JOIN lex l ON l.token = t.tok),
w AS (
  SELECT *, lag(kind) OVER (PARTITION BY rid ORDER BY pos) AS k1,
         lag(intensity) OVER (PARTITION BY rid ORDER BY pos) AS i1,
         lag(kind, 2) OVER (PARTITION BY rid ORDER BY pos) AS k2
  FROM e),
c AS (
  SELECT rid,
         CASE WHEN kind = 'term' THEN
           least(greatest(polarity * CASE WHEN k1 = 'modifier' THEN i1 ELSE 1.0 END, -1.0), 1.0)
           * CASE WHEN (k1 = 'modifier' AND k2 = 'negator') OR k1 = 'negator' THEN -0.5 ELSE 1.0 END
         END AS p,
         CASE WHEN kind = 'term' THEN
           least(greatest(subjectivity * CASE WHEN k1 = 'modifier' THEN i1 ELSE 1.0 END, 0.0), 1.0)
         END AS sub
  FROM w),
sc AS (
SELECT s.id_str, s.created_at, s.raw_text, s.lon, s.lat,
       CASE WHEN s.cleaned IS NULL THEN NULL ELSE coalesce(avg(c.p), 0.0) END AS polarity
FROM s LEFT JOIN c USING (rid)
GROUP BY s.rid, s.id_str, s.created_at, s.raw_text, s.lon, s.lat, s.cleaned)
SELECT CAST(floor(lon) AS INTEGER) AS cell_lon, CAST(floor(lat) AS INTEGER) AS cell_lat,
       count(*) AS statuses, avg(polarity) AS avg_polarity
FROM sc WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2
