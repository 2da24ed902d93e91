SELECT id_str, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at_text FROM statuses
