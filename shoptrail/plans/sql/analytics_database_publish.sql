-- uses: minute_sales_upsert, sales_by_category, customer_features
SELECT 'sales_per_minute' AS table_name, minute_start, NULL::VARCHAR AS category, total_sales
FROM minute_sales_upsert
UNION ALL BY NAME
SELECT 'sales_by_category' AS table_name, * FROM sales_by_category
UNION ALL BY NAME
SELECT 'customer_features' AS table_name, * FROM customer_features
