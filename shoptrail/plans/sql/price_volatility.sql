-- uses: period_events | hourly_trends
SELECT * FROM hourly_trends
