-- The stored events and the topic's together; only the latter have a message_id.
-- uses: message_events
SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM message_events
