-- uses: message_events | hourly_trends
SELECT hour_start, avg_trend, peak_trend FROM hourly_trends
