-- Every weather message once, envelope unchanged.
SELECT DISTINCT ON (topic_partition, topic_offset)
       topic, topic_partition, topic_offset, msg_key, msg_value, broker_time, broker_time_type
FROM topic_messages WHERE topic = 'weather'
