SELECT DISTINCT ON (message_id) message_id, publish_time, data FROM topic_messages
