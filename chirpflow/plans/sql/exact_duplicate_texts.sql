WITH c AS (
  SELECT id_str, created_at, "user".id_str AS user_id,
         trim(regexp_replace(regexp_replace(regexp_replace(nullif(text, ''), '[^\x00-\x7F]', '', 'g'),
              '@[A-Za-z0-9]+|[^0-9A-Za-z \t] {33}|\w+://[^\x09-\x0D\x1C-\x20]+', ' ', 'g'),
              '[\x09-\x0D\x1C-\x20]+', ' ', 'g'), ' ') AS cleaned_tweet
  FROM statuses)
SELECT cleaned_tweet, count(DISTINCT id_str) AS statuses, count(DISTINCT user_id) AS authors,
       arg_min(id_str, (created_at, CAST(id_str AS DECIMAL(38, 0)), id_str)) AS first_id
FROM c WHERE cleaned_tweet IS NOT NULL AND cleaned_tweet <> ''
GROUP BY 1 HAVING count(DISTINCT id_str) >= 2
