-- segment_revenue: the query's result in DuckDB SQL over the clean and fact tables.
SELECT segment, users, revenue, revenue::DOUBLE / users AS arpu,
       users::DOUBLE / sum(users) OVER () AS user_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT CASE WHEN active_days <= 0 THEN 'inactive' WHEN active_days < 8 THEN 'light'
            WHEN active_days < 15 THEN 'regular' ELSE 'power' END AS segment, count(*) AS users, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM user_facts GROUP BY 1) x
