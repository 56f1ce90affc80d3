-- month_close_restatement: the query's result in DuckDB SQL over the clean and fact tables.
WITH in_time AS (
    SELECT * FROM ad_stats
    WHERE reported_at < date_trunc('month', stat_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY
), closed_reports AS (
    SELECT stat_date, arg_max({'i': impressions, 'c': clicks, 's': spend}, reported_at) AS r
    FROM in_time GROUP BY campaign_id, stat_date
), closed_orders AS (
    SELECT o.order_id, o.ordered_at, arg_max(p.status, p.updated_at) AS status
    FROM purchases p JOIN c_orders o USING (order_id)
    WHERE p.updated_at < date_trunc('month', o.ordered_at) + INTERVAL 1 MONTH + INTERVAL 5 DAY
    GROUP BY o.order_id, o.ordered_at
), amounts AS (
    SELECT stat_date AS dated, 0 AS sc, 0 AS sn, 0 AS rc, 0 AS rn FROM ad_stats
    UNION ALL SELECT ordered_at, 0, 0, 0, 0 FROM c_orders
    UNION ALL SELECT stat_date, r.s, 0, 0, 0 FROM closed_reports
              WHERE r.i >= 0 AND r.c >= 0 AND r.s >= 0 AND r.c <= r.i
    UNION ALL SELECT stat_date, 0, spend, 0, 0 FROM c_ad_stats
    UNION ALL SELECT o.ordered_at, 0, 0, l.revenue, 0 FROM closed_orders o JOIN c_lines l USING (order_id)
              WHERE o.status = 'paid'
    UNION ALL SELECT ordered_at, 0, 0, 0, revenue FROM order_facts
)
SELECT CAST(date_trunc('month', dated) AS DATE) AS month,
       CAST(sum(sc) AS DECIMAL(38,2)) AS spend_at_close, CAST(sum(sn) AS DECIMAL(38,2)) AS spend_now,
       CAST(sum(sn) - sum(sc) AS DECIMAL(38,2)) AS spend_change,
       CAST(sum(rc) AS DECIMAL(38,2)) AS revenue_at_close, CAST(sum(rn) AS DECIMAL(38,2)) AS revenue_now,
       CAST(sum(rn) - sum(rc) AS DECIMAL(38,2)) AS revenue_change
FROM amounts GROUP BY 1
