-- Every data line once per replay window that holds it, with its time shifted.
-- uses: export_events
SELECT export_events.* REPLACE (event_time + to_days(shift) AS event_time), window_no
FROM export_events
JOIN (VALUES (1, 0, 1, 1743), (2, 1, 3, 1799), (3, 2, 5, 1855))
    AS windows(window_no, low, high, shift)
    ON row_no > low * unit AND row_no <= high * unit
