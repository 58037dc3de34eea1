-- uses: sales_per_minute
SELECT *,
    CASE WHEN minute_start IN (SELECT minute_start FROM stored_minute_totals)
         THEN 'updated' ELSE 'inserted' END AS outcome
FROM sales_per_minute
UNION ALL
SELECT *, 'kept' FROM stored_minute_totals ANTI JOIN sales_per_minute USING (minute_start)
