-- validate_retail_tables: the result stated in plain SQL (DuckDB dialect); tests compare the Spark analysis with it.
SELECT 'customer_info' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.customer_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_info x
UNION ALL
SELECT 'customer_info' AS table_name, 'duplicate_key' AS rule,
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM customer_info y WHERE y.customer_id = x.customer_id) > 1) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_info x
UNION ALL
SELECT 'customer_info' AS table_name, 'unknown_value' AS rule,
       COUNT(*) FILTER (WHERE (x.gender IS NOT NULL AND x.gender NOT IN ('M', 'F')) OR (x.education IS NOT NULL AND x.education NOT IN ('Graduate Degree', 'Partial College', 'High School Degree', 'Bachelors Degree', 'Partial High School')) OR (x.avg_yearly_income IS NOT NULL AND x.avg_yearly_income NOT IN ('$10K - $30K', '$30K - $50K', '$50K - $70K', '$70K - $90K', '$90K - $110K', '$110K - $130K', '$130K - $150K', '$150K +'))) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_info x
UNION ALL
SELECT 'store_info' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.store_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM store_info x
UNION ALL
SELECT 'store_info' AS table_name, 'duplicate_key' AS rule,
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM store_info y WHERE y.store_id = x.store_id) > 1) AS violating_rows,
       COUNT(*) AS total_rows
FROM store_info x
UNION ALL
SELECT 'food_info' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.food_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM food_info x
UNION ALL
SELECT 'food_info' AS table_name, 'duplicate_key' AS rule,
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM food_info y WHERE y.food_id = x.food_id) > 1) AS violating_rows,
       COUNT(*) AS total_rows
FROM food_info x
UNION ALL
SELECT 'promotion' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.promotion_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM promotion x
UNION ALL
SELECT 'promotion' AS table_name, 'duplicate_key' AS rule,
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM promotion y WHERE y.promotion_id = x.promotion_id) > 1) AS violating_rows,
       COUNT(*) AS total_rows
FROM promotion x
UNION ALL
SELECT 'sales_fact' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.sale_id IS NULL OR x.store_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM sales_fact x
UNION ALL
SELECT 'sales_fact' AS table_name, 'duplicate_key' AS rule,
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM sales_fact y WHERE y.sale_id = x.sale_id) > 1) AS violating_rows,
       COUNT(*) AS total_rows
FROM sales_fact x
UNION ALL
SELECT 'sales_fact' AS table_name, 'orphan_ref' AS rule,
       COUNT(*) FILTER (WHERE (x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_info z WHERE z.store_id = x.store_id))) AS violating_rows,
       COUNT(*) AS total_rows
FROM sales_fact x
UNION ALL
SELECT 'sales_fact' AS table_name, 'unknown_value' AS rule,
       COUNT(*) FILTER (WHERE (x.sales_country IS NOT NULL AND x.sales_country NOT IN ('USA', 'Mexico', 'Canada'))) AS violating_rows,
       COUNT(*) AS total_rows
FROM sales_fact x
UNION ALL
SELECT 'sales_fact' AS table_name, 'negative_amount' AS rule,
       COUNT(*) FILTER (WHERE COALESCE(x.store_sales < 0, FALSE) OR COALESCE(x.store_cost < 0, FALSE)) AS violating_rows,
       COUNT(*) AS total_rows
FROM sales_fact x
UNION ALL
SELECT 'customer_food' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.customer_id IS NULL OR x.food_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_food x
UNION ALL
SELECT 'customer_food' AS table_name, 'orphan_ref' AS rule,
       COUNT(*) FILTER (WHERE (x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_info z WHERE z.customer_id = x.customer_id)) OR (x.food_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_info z WHERE z.food_id = x.food_id))) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_food x
UNION ALL
SELECT 'food_store' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.food_id IS NULL OR x.store_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM food_store x
UNION ALL
SELECT 'food_store' AS table_name, 'orphan_ref' AS rule,
       COUNT(*) FILTER (WHERE (x.food_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM food_info z WHERE z.food_id = x.food_id)) OR (x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_info z WHERE z.store_id = x.store_id))) AS violating_rows,
       COUNT(*) AS total_rows
FROM food_store x
UNION ALL
SELECT 'customer_store' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.customer_id IS NULL OR x.store_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_store x
UNION ALL
SELECT 'customer_store' AS table_name, 'orphan_ref' AS rule,
       COUNT(*) FILTER (WHERE (x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_info z WHERE z.customer_id = x.customer_id)) OR (x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_info z WHERE z.store_id = x.store_id))) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_store x
UNION ALL
SELECT 'customer_promo' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.customer_id IS NULL OR x.promotion_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_promo x
UNION ALL
SELECT 'customer_promo' AS table_name, 'orphan_ref' AS rule,
       COUNT(*) FILTER (WHERE (x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_info z WHERE z.customer_id = x.customer_id)) OR (x.promotion_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promotion z WHERE z.promotion_id = x.promotion_id))) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_promo x
UNION ALL
SELECT 'customer_media' AS table_name, 'null_key' AS rule,
       COUNT(*) FILTER (WHERE x.customer_id IS NULL) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_media x
UNION ALL
SELECT 'customer_media' AS table_name, 'orphan_ref' AS rule,
       COUNT(*) FILTER (WHERE (x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_info z WHERE z.customer_id = x.customer_id))) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_media x
UNION ALL
SELECT 'customer_media' AS table_name, 'unknown_value' AS rule,
       COUNT(*) FILTER (WHERE (x.media_type IS NOT NULL AND x.media_type NOT IN ('TV', 'Radio', 'Daily Paper', 'Sunday Paper', 'Street Flyer', 'In-Store Coupon', 'Email', 'Mobile App', 'Billboard', 'Mail Catalog'))) AS violating_rows,
       COUNT(*) AS total_rows
FROM customer_media x
