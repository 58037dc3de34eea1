-- uses: stored_events | customer_summary
SELECT *, TIMESTAMP '2025-01-05' AS feature_timestamp FROM customer_summary
