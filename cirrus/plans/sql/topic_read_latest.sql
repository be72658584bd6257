-- Weather messages after each partition's offset at the first start, 2025-04-15 00:00:00 UTC.
WITH env AS (
  SELECT DISTINCT ON (topic_partition, topic_offset) *
  FROM topic_messages WHERE topic = 'weather'),
start AS (
  SELECT topic_partition, max(topic_offset) AS start_offset
  FROM env WHERE broker_time < TIMESTAMPTZ '2025-04-15 00:00:00+00'
  GROUP BY topic_partition)
SELECT e.topic, e.topic_partition, e.topic_offset, e.msg_key, e.msg_value, e.broker_time, e.broker_time_type
FROM env e LEFT JOIN start s ON s.topic_partition = e.topic_partition
WHERE s.start_offset IS NULL OR e.topic_offset > s.start_offset
