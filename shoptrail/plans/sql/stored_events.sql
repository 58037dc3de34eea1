-- The fact table, as a step that others can follow.
SELECT * FROM raw_events
