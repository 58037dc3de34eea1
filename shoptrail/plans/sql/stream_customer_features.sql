-- uses: message_events | customer_summary
SELECT * FROM customer_summary
