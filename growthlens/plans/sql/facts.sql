-- Shared fact tables over the clean tables, in DuckDB SQL.
attribution AS (
    SELECT u.user_id, u.campaign_id,
           CASE WHEN u.campaign_id IS NULL THEN 'organic' ELSE coalesce(c.channel, 'unknown') END AS channel,
           CASE WHEN u.campaign_id IS NULL THEN 'organic' ELSE coalesce(c.campaign_type, 'unknown') END AS campaign_type,
           u.campaign_id IS NULL AS is_organic
    FROM c_users u LEFT JOIN c_campaigns c ON u.campaign_id = c.campaign_id
),
user_profile AS (
    SELECT u.user_id, u.registration_date,
           CAST(date_trunc('month', u.registration_date) AS DATE) AS cohort_month,
           a.campaign_id, a.channel, a.campaign_type, coalesce(u.device, 'unknown') AS device,
           coalesce(u.country, 'unknown') AS country
    FROM c_users u JOIN attribution a USING (user_id)
),
user_days AS (
    SELECT user_id, activity_date, count(*) AS events FROM c_activity GROUP BY user_id, activity_date
),
order_lines AS (
    SELECT l.order_id, CAST(sum(l.quantity) AS BIGINT) AS units,
           CAST(sum(l.revenue) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(l.quantity * coalesce(p.unit_cost, 0)) AS DECIMAL(38,2)) AS cogs
    FROM c_lines l LEFT JOIN c_products p USING (product_id) GROUP BY l.order_id
),
order_facts AS (
    SELECT o.order_id, o.user_id, o.ordered_at, CAST(o.ordered_at AS DATE) AS order_date,
           coalesce(t.units, 0) AS units,
           CAST(coalesce(t.revenue, 0) AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(t.cogs, 0) AS DECIMAL(38,2)) AS cogs,
           CAST(coalesce(t.revenue, 0) - coalesce(t.cogs, 0) AS DECIMAL(38,2)) AS gross_profit
    FROM c_orders o LEFT JOIN order_lines t USING (order_id) WHERE o.is_paid
),
user_orders AS (
    SELECT f.user_id, count(*) AS orders, sum(f.revenue) AS revenue, sum(f.gross_profit) AS gross_profit,
           sum(CASE WHEN f.order_date - p.registration_date BETWEEN 0 AND 29 THEN f.revenue END) AS revenue_30d,
           min(f.ordered_at) AS first_order_at
    FROM order_facts f JOIN user_profile p USING (user_id) GROUP BY f.user_id
),
user_active AS (
    SELECT user_id, count(*) AS active_days FROM user_days GROUP BY user_id
),
user_facts AS (
    SELECT p.user_id, p.registration_date, p.cohort_month, p.campaign_id, p.channel, p.campaign_type, p.device,
           CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(o.revenue, 0) AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(o.gross_profit, 0) AS DECIMAL(38,2)) AS gross_profit,
           CAST(coalesce(o.revenue_30d, 0) AS DECIMAL(38,2)) AS revenue_30d,
           o.first_order_at,
           CAST(coalesce(a.active_days, 0) AS BIGINT) AS active_days
    FROM user_profile p LEFT JOIN user_orders o USING (user_id) LEFT JOIN user_active a USING (user_id)
),
campaign_spend AS (
    SELECT campaign_id, sum(spend) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM c_ad_stats GROUP BY campaign_id
),
campaign_users AS (
    SELECT campaign_id, count(*) AS users, sum(gross_profit) AS gross_profit
    FROM user_facts WHERE campaign_id IS NOT NULL GROUP BY campaign_id
),
campaign_totals AS (
    SELECT k.campaign_id,
           coalesce(c.channel, 'unknown') AS channel,
           coalesce(c.campaign_type, 'unknown') AS campaign_type,
           CAST(coalesce(s.spend, 0) AS DECIMAL(38,2)) AS spend,
           CAST(coalesce(s.impressions, 0) AS BIGINT) AS impressions,
           CAST(coalesce(s.clicks, 0) AS BIGINT) AS clicks,
           CAST(coalesce(u.users, 0) AS BIGINT) AS users,
           CAST(coalesce(u.gross_profit, 0) AS DECIMAL(38,2)) AS gross_profit
    FROM (SELECT campaign_id FROM c_campaigns UNION SELECT campaign_id FROM c_ad_stats) k
    LEFT JOIN c_campaigns c USING (campaign_id)
    LEFT JOIN campaign_spend s USING (campaign_id)
    LEFT JOIN campaign_users u USING (campaign_id)
),
observed_days AS (
    SELECT CAST(unnest(generate_series(min(activity_date)::TIMESTAMP, max(activity_date)::TIMESTAMP,
                                       INTERVAL 1 DAY)) AS DATE) AS activity_date
    FROM user_days
),
monthly AS (
    SELECT m.month, m.days, coalesce(a.user_days, 0) AS user_days, coalesce(a.mau, 0) AS mau
    FROM (SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month, count(*) AS days
          FROM observed_days GROUP BY 1) m
    LEFT JOIN (SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month,
                      count(*) AS user_days, count(DISTINCT user_id) AS mau
               FROM user_days GROUP BY 1) a USING (month)
),
stickiness_rows AS (
    SELECT month, CAST(days AS BIGINT) AS days, user_days::DOUBLE / days AS avg_dau,
           CAST(mau AS BIGINT) AS mau,
           user_days::DOUBLE / nullif(days * mau, 0) AS stickiness
    FROM monthly
),
paid_lines AS (
    SELECT l.order_id, l.product_id, l.quantity, l.revenue, o.user_id,
           coalesce(p.category, 'unknown') AS category, p.unit_cost
    FROM c_lines l JOIN c_orders o ON o.order_id = l.order_id AND o.is_paid
    LEFT JOIN c_products p ON p.product_id = l.product_id
)
