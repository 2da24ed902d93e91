WITH k AS (SELECT DISTINCT lower(trim(keyword)) AS keyword FROM track_words
           WHERE trim(keyword) <> ''),
m AS (
  SELECT k.keyword, CAST(s.created_at AS DATE) AS day, s.id_str
  FROM statuses s JOIN k
    ON CASE WHEN contains(lower(s.text), k.keyword) THEN regexp_matches(s.text, '(?i)(^|[^\pL\pN_])' || regexp_escape(k.keyword)
                              || '($|[^\pL\pN_])') ELSE false END)
SELECT keyword, day, count(DISTINCT id_str) AS statuses FROM m GROUP BY 1, 2
