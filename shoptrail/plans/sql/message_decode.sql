-- uses: message_fields
SELECT * EXCLUDE (topic_partition, topic_offset, arrived_at, is_object) FROM message_fields
