-- last_event_before_order: the query's result in DuckDB SQL over the clean and fact tables.
SELECT o.order_id, o.user_id, e.event_id, e.event_type, e.platform, e.page,
       CAST(floor((epoch_us(o.ordered_at) - epoch_us(e.event_ts)) / 1000000) AS BIGINT) AS seconds_before
FROM order_facts o
LEFT JOIN (
    SELECT f.order_id, arg_max(a, {'at': a.event_ts, 'id': a.event_id}) AS r
    FROM order_facts f JOIN c_activity a
      ON a.user_id = f.user_id AND a.event_ts <= f.ordered_at AND a.event_type <> 'purchase'
    GROUP BY f.order_id
) l USING (order_id)
LEFT JOIN c_activity e ON e.event_id = l.r.event_id
