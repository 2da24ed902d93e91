WITH s AS (SELECT "user".id_str AS user_id, CAST(created_at AS DATE) AS day FROM statuses),
first AS (SELECT user_id, min(day) AS day FROM s GROUP BY 1)
SELECT a.day, a.active, coalesce(f.new, 0) AS new
FROM (SELECT day, count(DISTINCT user_id) AS active FROM s GROUP BY 1) a
LEFT JOIN (SELECT day, count(*) AS new FROM first GROUP BY 1) f USING (day)
