WITH c AS (SELECT event_id, event_time, data,
                  regexp_replace(data, '[^A-Za-z0-9+/=]', '', 'g') AS kept
           FROM control_events),
v AS (
  SELECT DISTINCT event_id, event_time,
         CASE WHEN regexp_matches(kept, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')
              THEN try(decode(from_base64(kept))) END AS message
  FROM c),
j AS (
  SELECT event_id, event_time, message,
         CASE WHEN try(json_valid(message)) AND json_type(message) = 'OBJECT'
              THEN message END AS obj
  FROM v WHERE message IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY event_time, event_id) AS INTEGER) AS run,
       event_id, event_time,
       CASE WHEN json_type(obj, '$.action') = 'VARCHAR' THEN obj ->> '$.action' END AS action,
       CASE WHEN json_type(obj, '$.seconds') IN ('BIGINT', 'UBIGINT')
            THEN CAST(obj ->> '$.seconds' AS BIGINT) END AS seconds
FROM j
