-- uses: all_events | tiered_events | daily_measures
SELECT * FROM daily_measures
