-- uses: message_fields, message_events
SELECT message_id,
    CASE WHEN NOT sent.is_object THEN 'bad_json'
         WHEN typed.event_time IS NULL THEN 'bad_time'
         WHEN (sent.product_id IS NOT NULL AND typed.product_id IS NULL)
           OR (sent.user_id IS NOT NULL AND typed.user_id IS NULL)
           OR (sent.price IS NOT NULL AND typed.price IS NULL) THEN 'bad_number'
         ELSE 'ok' END AS status
FROM message_fields AS sent JOIN message_events AS typed USING (message_id)
