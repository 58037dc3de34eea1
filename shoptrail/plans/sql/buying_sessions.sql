-- The sessions with a purchase; null is one of them if a purchase has no session.
SELECT DISTINCT user_session AS buyer, 1 AS bought FROM raw_events WHERE event_type = 'purchase'
