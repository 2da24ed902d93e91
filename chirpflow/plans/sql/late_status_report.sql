SELECT CAST(created_at AS DATE) AS day,
       count(*) AS statuses,
       count(*) FILTER (WHERE epoch_us(collected_at) - epoch_us(created_at) > 600000000) AS late,
       CAST(floor(max(epoch_us(collected_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT)
           AS max_lag_seconds
FROM statuses
GROUP BY 1
