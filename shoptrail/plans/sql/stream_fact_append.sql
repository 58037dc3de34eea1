-- uses: message_events
SELECT * EXCLUDE (message_id, topic_partition, topic_offset, arrived_at, is_object, event_id)
FROM message_events
