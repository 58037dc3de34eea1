-- uses: sales_per_minute, sales_by_category, customer_features
SELECT 'sales_per_minute' AS table_name, count(*) AS row_count, sum(total_sales) AS total
FROM sales_per_minute
UNION ALL SELECT 'sales_by_category', count(*), sum(total_sales) FROM sales_by_category
UNION ALL SELECT 'customer_features', count(*), sum(total_spent) FROM customer_features
