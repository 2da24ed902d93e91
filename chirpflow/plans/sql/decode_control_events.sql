WITH c AS (SELECT event_id, event_time, data,
                  regexp_replace(data, '[^A-Za-z0-9+/=]', '', 'g') AS kept
           FROM control_events)
SELECT event_id, event_time,
       CASE WHEN regexp_matches(kept, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')
            THEN try(decode(from_base64(kept))) END AS message,
       (CASE WHEN regexp_matches(kept, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')
             THEN try(decode(from_base64(kept))) END) IS NOT NULL AS valid
FROM c
