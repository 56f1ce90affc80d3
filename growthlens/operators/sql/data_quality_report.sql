-- data_quality_report: the query's result in DuckDB SQL over the clean and fact tables.
SELECT table_name, issue, CAST(rows AS BIGINT) AS rows FROM (
SELECT 'ad_stats' AS table_name, 'repeated_row' AS issue, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT campaign_id, stat_date, reported_at FROM ad_stats)) AS BIGINT) AS rows FROM ad_stats
UNION ALL
SELECT 'app_users' AS table_name, 'repeated_row' AS issue, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id FROM app_users)) AS BIGINT) AS rows FROM app_users
UNION ALL
SELECT 'activity' AS table_name, 'repeated_row' AS issue, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_id FROM activity)) AS BIGINT) AS rows FROM activity
UNION ALL
SELECT 'purchases' AS table_name, 'repeated_row' AS issue, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, updated_at FROM purchases)) AS BIGINT) AS rows FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, 'repeated_row' AS issue, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, line_no FROM purchase_lines)) AS BIGINT) AS rows FROM purchase_lines
UNION ALL
SELECT 'ad_stats', 'superseded', CAST(coalesce(sum(versions - 1), 0) AS BIGINT) FROM ad_checked
UNION ALL
SELECT 'ad_stats', 'invalid_latest', count(*) FROM ad_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'ad_stats', 'unknown_campaign', count(*) FROM c_ad_stats WHERE campaign_id NOT IN (SELECT campaign_id FROM campaigns)
UNION ALL
SELECT 'app_users', 'unknown_campaign', count(*) FROM c_users WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
UNION ALL
SELECT 'activity', 'anonymous', count(DISTINCT event_id) FROM activity WHERE user_id IS NULL
UNION ALL
SELECT 'activity', 'unknown_user', count(*) FROM c_activity WHERE user_id NOT IN (SELECT user_id FROM c_users)
UNION ALL
SELECT 'activity', 'before_signup', count(*) FROM c_activity a JOIN c_users u USING (user_id) WHERE a.event_ts < u.registered_at
UNION ALL
SELECT 'purchases', 'unknown_user', count(*) FROM c_orders WHERE user_id NOT IN (SELECT user_id FROM c_users)
UNION ALL
SELECT 'purchase_lines', 'invalid_line', (SELECT count(*) FROM lines_distinct) - (SELECT count(*) FROM c_lines)
UNION ALL
SELECT 'purchase_lines', 'unknown_order', count(*) FROM c_lines WHERE order_id NOT IN (SELECT order_id FROM purchases)
UNION ALL
SELECT 'purchase_lines', 'unknown_product', count(*) FROM c_lines WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'products', 'null_cost', count(*) FROM c_products WHERE unit_cost IS NULL
) x
