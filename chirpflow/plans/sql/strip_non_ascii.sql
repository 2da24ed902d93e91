SELECT id_str,
       regexp_replace(nullif(text, ''), '[^\x00-\x7F]', '', 'g') AS text,
       regexp_replace(nullif("user".location, ''), '[^\x00-\x7F]', '', 'g') AS user_location,
       regexp_replace(nullif("user".description, ''), '[^\x00-\x7F]', '', 'g') AS user_description
FROM statuses
