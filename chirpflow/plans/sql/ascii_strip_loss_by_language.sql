SELECT lang, count(*) AS statuses,
       count(*) FILTER (WHERE text <> regexp_replace(text, '[^\x00-\x7F]', '', 'g')) AS changed,
       sum(length(text) - length(regexp_replace(text, '[^\x00-\x7F]', '', 'g'))) AS removed_chars
FROM statuses WHERE text IS NOT NULL AND text <> '' GROUP BY 1
