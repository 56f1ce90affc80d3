-- matured_channel_value: the query's result in DuckDB SQL over the clean and fact tables.
SELECT *, cac < ltv AS is_viable FROM (
    SELECT u.channel, h AS horizon_days, count(*) FILTER (mature) AS mature_users,
           CAST(coalesce(sum(r) FILTER (mature), 0) AS DECIMAL(38,2)) AS revenue,
           coalesce(sum(r) FILTER (mature), 0)::DOUBLE / nullif(count(*) FILTER (mature), 0) AS ltv,
           any_value(k.cac) AS cac
    FROM (SELECT p.channel, h,
                 coalesce(p.registration_date + h - 1 <= (SELECT max(order_date) FROM order_facts), false) AS mature,
                 (SELECT sum(revenue) FROM order_facts f WHERE f.user_id = p.user_id
                  AND f.order_date - p.registration_date >= 0 AND f.order_date - p.registration_date < h) AS r
          FROM user_facts p, (SELECT unnest([30, 90, 180]) AS h) hs) u
    LEFT JOIN (SELECT channel, sum(spend)::DOUBLE / nullif(sum(users), 0) AS cac FROM campaign_totals
               WHERE channel <> 'unknown' GROUP BY channel) k ON k.channel = u.channel
    GROUP BY u.channel, h)
