SELECT * FROM statuses
WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])(colombia)($|[^\pL\pN_])')
