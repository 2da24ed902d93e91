SELECT id_str,
       trim(regexp_replace(
           regexp_replace(
               regexp_replace(nullif(text, ''), '[^\x00-\x7F]', '', 'g'),
               '@[A-Za-z0-9]+|[^0-9A-Za-z \t] {33}|\w+://[^\x09-\x0D\x1C-\x20]+', ' ', 'g'),
           '[\x09-\x0D\x1C-\x20]+', ' ', 'g'), ' ') AS cleaned_tweet
FROM statuses
