SELECT decode(data) AS line FROM topic_messages WHERE data IS NOT NULL AND try(decode(data)) IS NOT NULL
