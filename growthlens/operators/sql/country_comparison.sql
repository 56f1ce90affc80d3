-- country_comparison: the query's result in DuckDB SQL over the clean and fact tables.
WITH money AS (
    SELECT p.country, count(*) AS users, count(*) FILTER (WHERE f.orders >= 1) AS payers,
           sum(f.revenue) AS revenue
    FROM user_facts f JOIN user_profile p USING (user_id) GROUP BY p.country
),
kept AS (
    SELECT p.country, n.day_n, count(d.user_id)::DOUBLE / count(*)::DOUBLE AS retention
    FROM user_profile p
    CROSS JOIN (SELECT unnest([1, 7, 30]) AS day_n) n
    LEFT JOIN user_days d ON d.user_id = p.user_id
                         AND d.activity_date - p.registration_date = n.day_n
    GROUP BY p.country, n.day_n
)
SELECT m.country, CAST(m.users AS BIGINT) AS users, CAST(m.payers AS BIGINT) AS payers,
       m.payers::DOUBLE / nullif(m.users, 0)::DOUBLE AS payer_share,
       m.revenue,
       m.revenue::DOUBLE / nullif(m.users, 0)::DOUBLE AS arpu,
       max(k.retention) FILTER (WHERE k.day_n = 1) AS d1_retention,
       max(k.retention) FILTER (WHERE k.day_n = 7) AS d7_retention,
       max(k.retention) FILTER (WHERE k.day_n = 30) AS d30_retention
FROM money m LEFT JOIN kept k USING (country)
GROUP BY m.country, m.users, m.payers, m.revenue
