-- stream_hourly_orders: orders per creation hour and those whose latest status is paid.
SELECT date_trunc('hour', ordered_at) AS window_start,
       date_trunc('hour', ordered_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'paid') AS paid_orders
FROM c_orders GROUP BY 1, 2
