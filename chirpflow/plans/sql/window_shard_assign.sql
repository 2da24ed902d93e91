SELECT message_id, publish_time,
       CASE WHEN data IS NULL THEN NULL ELSE try(decode(data)) END AS body,
       time_bucket(INTERVAL 1 MINUTE, publish_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
           AS window_start,
       time_bucket(INTERVAL 1 MINUTE, publish_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
           + INTERVAL 1 MINUTE AS window_end,
       CASE WHEN regexp_matches(message_id, '^[0-9]+$')
            THEN CAST(CAST(message_id AS DECIMAL(38, 0)) % 4 AS INTEGER) END AS shard_id
FROM topic_messages
