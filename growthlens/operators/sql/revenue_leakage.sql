-- revenue_leakage: the query's result in DuckDB SQL over the raw and clean tables.
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS orders,
       CAST(sum(v) AS DECIMAL(38,2)) AS order_value,
       count(*) FILTER (NOT was_paid) AS unpaid_orders,
       CAST(coalesce(sum(v) FILTER (NOT was_paid), 0) AS DECIMAL(38,2)) AS unpaid_value,
       count(*) FILTER (was_paid AND status = 'cancelled') AS cancelled_orders,
       CAST(coalesce(sum(v) FILTER (was_paid AND status = 'cancelled'), 0) AS DECIMAL(38,2)) AS cancelled_value,
       count(*) FILTER (was_paid AND status = 'refunded') AS refunded_orders,
       CAST(coalesce(sum(v) FILTER (was_paid AND status = 'refunded'), 0) AS DECIMAL(38,2)) AS refunded_value,
       coalesce(sum(v) FILTER (NOT was_paid OR status IN ('cancelled', 'refunded')), 0)::DOUBLE
           / nullif(sum(v), 0)::DOUBLE AS lost_share
FROM (SELECT o.order_id, o.ordered_at, o.status,
             o.order_id IN (SELECT order_id FROM purchases WHERE status = 'paid') AS was_paid,
             coalesce((SELECT sum(revenue) FROM c_lines l WHERE l.order_id = o.order_id), 0) AS v
      FROM c_orders o) x
GROUP BY 1
