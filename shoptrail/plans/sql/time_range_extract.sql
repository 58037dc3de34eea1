-- uses: period_events
SELECT * FROM period_events WHERE category_level1 = 'electronics'
