-- ltv: the query's result in DuckDB SQL over the clean and fact tables.
SELECT cohort_month, count(*) AS users, CAST(sum(revenue_30d) AS DECIMAL(38,2)) AS revenue,
       sum(revenue_30d)::DOUBLE / count(*) AS ltv FROM user_facts GROUP BY cohort_month
