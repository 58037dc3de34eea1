-- uses: window_events
SELECT line_id, window_no, file_name, row_no,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS shifted_time
FROM window_events
