-- Message values found at two or more offsets of the weather topic.
WITH env AS (
  SELECT DISTINCT ON (topic_partition, topic_offset) *
  FROM topic_messages WHERE topic = 'weather')
SELECT msg_value, count(*) AS copies, min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM env WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0
GROUP BY msg_value HAVING count(*) >= 2
