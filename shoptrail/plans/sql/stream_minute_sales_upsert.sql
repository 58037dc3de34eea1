-- uses: streamed_minutes
SELECT * FROM streamed_minutes
UNION ALL
SELECT * FROM stored_minute_totals ANTI JOIN streamed_minutes USING (minute_start)
