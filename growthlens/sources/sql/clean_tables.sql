-- Clean tables computed from the raw tables, in DuckDB SQL.
c_campaigns AS (
    SELECT campaign_id, campaign_name,
           nullif(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '') AS channel,
           nullif(lower(regexp_replace(campaign_type, '^\s+|\s+$', '', 'g')), '') AS campaign_type,
           started_on, ended_on, daily_budget
    FROM campaigns
),
ad_latest AS (
    SELECT campaign_id, stat_date, r.impressions, r.clicks, r.spend, r.reported_at, r.source, versions
    FROM (SELECT campaign_id, stat_date,
                 arg_max({'impressions': impressions, 'clicks': clicks, 'spend': spend,
                          'reported_at': reported_at, 'source': source}, reported_at) AS r,
                 count(DISTINCT reported_at) AS versions
          FROM ad_stats GROUP BY campaign_id, stat_date)
),
ad_checked AS (
    SELECT *, CASE
        WHEN impressions IS NULL OR clicks IS NULL OR spend IS NULL THEN 'null_metric'
        WHEN impressions < 0 OR clicks < 0 OR spend < 0 THEN 'negative_metric'
        WHEN clicks > impressions THEN 'clicks_exceed_impressions' END AS reason
    FROM ad_latest
),
c_ad_stats AS (
    SELECT campaign_id, stat_date, impressions, clicks, spend, reported_at, source, versions
    FROM ad_checked WHERE reason IS NULL
),
c_users AS (
    SELECT user_id, any_value(registered_at) AS registered_at,
           CAST(any_value(registered_at) AS DATE) AS registration_date,
           any_value(campaign_id) AS campaign_id,
           nullif(lower(regexp_replace(any_value(device), '^[ \t]+|[ \t]+$', '', 'g')), '') AS device,
           any_value(country) AS country
    FROM app_users GROUP BY user_id
),
c_activity AS (
    SELECT event_id, any_value(user_id) AS user_id, any_value(event_ts) AS event_ts,
           any_value(received_at) AS received_at,
           CAST(any_value(event_ts) AS DATE) AS activity_date,
           any_value(event_type) AS event_type,
           nullif(lower(regexp_replace(any_value(platform), '^[ \t]+|[ \t]+$', '', 'g')), '') AS platform,
           any_value(page) AS page
    FROM activity WHERE user_id IS NOT NULL GROUP BY event_id
),
c_orders AS (
    SELECT order_id, r.user_id, r.ordered_at, r.status, r.updated_at,
           nullif(upper(regexp_replace(r.coupon_code, '^\s+|\s+$', '', 'g')), '') AS coupon_code,
           changes, r.status = 'paid' AS is_paid
    FROM (SELECT order_id,
                 arg_max({'user_id': user_id, 'ordered_at': ordered_at, 'status': status,
                          'updated_at': updated_at, 'coupon_code': coupon_code}, updated_at) AS r,
                 count(DISTINCT updated_at) AS changes
          FROM purchases GROUP BY order_id)
),
lines_distinct AS (
    SELECT order_id, line_no, any_value(product_id) AS product_id,
           any_value(quantity) AS quantity, any_value(unit_price) AS unit_price
    FROM purchase_lines GROUP BY order_id, line_no
),
c_lines AS (
    SELECT order_id, line_no, product_id, quantity, unit_price,
           CAST(quantity * unit_price AS DECIMAL(38,2)) AS revenue
    FROM lines_distinct
    WHERE quantity > 0 AND unit_price IS NOT NULL AND unit_price >= 0
),
c_products AS (
    SELECT product_id,
           nullif(lower(regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g')), '') AS category,
           title, list_price, unit_cost
    FROM products
)
