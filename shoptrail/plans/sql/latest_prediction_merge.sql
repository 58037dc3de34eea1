-- uses: stream_latest_prediction
SELECT * EXCLUDE (scores) FROM stream_latest_prediction
UNION ALL
SELECT * FROM stored_predictions AS earlier
ANTI JOIN stream_latest_prediction AS later
    ON earlier.user_session IS NOT DISTINCT FROM later.user_session
