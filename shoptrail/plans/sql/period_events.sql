-- The events of the default reporting period.
SELECT * FROM raw_events
WHERE event_time BETWEEN TIMESTAMP '2024-07-01' AND TIMESTAMP '2025-01-01'
