SELECT message_id, publish_time, data, publish_time AS event_time FROM topic_messages
