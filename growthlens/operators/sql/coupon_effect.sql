-- coupon_effect: the query's result in DuckDB SQL over the clean and fact tables.
WITH o AS (
    SELECT f.*, c.coupon_code IS NOT NULL AS uses_coupon
    FROM order_facts f JOIN c_orders c USING (order_id)
),
totals AS (
    SELECT uses_coupon, count(*) AS orders, count(DISTINCT user_id) AS buyers,
           sum(revenue) AS revenue, sum(units) AS units
    FROM o GROUP BY 1
),
ranked AS (
    SELECT user_id, order_date, uses_coupon,
           row_number() OVER (PARTITION BY user_id ORDER BY ordered_at, order_id) AS nth,
           first_value(order_date) OVER (PARTITION BY user_id ORDER BY ordered_at, order_id) AS first_date,
           first_value(uses_coupon) OVER (PARTITION BY user_id ORDER BY ordered_at, order_id) AS first_coupon
    FROM o
),
firsts AS (
    SELECT first_coupon AS uses_coupon, count(DISTINCT user_id) AS first_buyers,
           count(*) FILTER (WHERE nth = 2 AND order_date - first_date BETWEEN 0 AND 29) AS repeaters
    FROM ranked GROUP BY 1
)
SELECT coalesce(t.uses_coupon, r.uses_coupon) AS uses_coupon,
       CAST(coalesce(t.orders, 0) AS BIGINT) AS orders, CAST(coalesce(t.buyers, 0) AS BIGINT) AS buyers,
       CAST(coalesce(t.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       t.revenue::DOUBLE / nullif(t.orders, 0) AS aov,
       t.units::DOUBLE / nullif(t.orders, 0) AS units_per_order,
       CAST(coalesce(r.first_buyers, 0) AS BIGINT) AS first_buyers,
       CAST(coalesce(r.repeaters, 0) AS BIGINT) AS repeaters,
       r.repeaters::DOUBLE / nullif(r.first_buyers, 0) AS repeat_rate
FROM totals t FULL JOIN firsts r ON t.uses_coupon = r.uses_coupon
