-- payback_period_by_channel: the query's result in DuckDB SQL over the clean and fact tables.
WITH base AS (
    SELECT s.channel, s.users, s.spend::DOUBLE / nullif(s.users, 0)::DOUBLE AS cac
    FROM (SELECT channel, CAST(sum(spend) AS DECIMAL(38,2)) AS spend, CAST(sum(users) AS BIGINT) AS users,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
FROM campaign_totals GROUP BY channel) s WHERE s.channel <> 'unknown'
),
profit AS (
    SELECT p.channel, f.order_date - p.registration_date AS day, sum(f.gross_profit) AS profit
    FROM order_facts f JOIN user_profile p USING (user_id)
    WHERE f.order_date - p.registration_date BETWEEN 0 AND 365
    GROUP BY 1, 2
),
curve AS (
    SELECT b.channel, b.users, b.cac, d.day,
           sum(coalesce(p.profit, 0)) OVER (PARTITION BY b.channel ORDER BY d.day) :: DOUBLE
               / nullif(b.users, 0)::DOUBLE AS per_user
    FROM base b CROSS JOIN (SELECT unnest(range(0, 366)) AS day) d
    LEFT JOIN profit p ON p.channel = b.channel AND p.day = d.day
)
SELECT channel, users, cac,
       CAST(min(day) FILTER (WHERE cac IS NOT NULL AND per_user >= cac) AS INTEGER) AS payback_day,
       max(per_user) FILTER (WHERE day = 365) AS profit_365d
FROM curve GROUP BY channel, users, cac
