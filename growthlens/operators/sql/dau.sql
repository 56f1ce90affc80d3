-- dau: the query's result in DuckDB SQL over the clean and fact tables.
SELECT o.activity_date, CAST(coalesce(d.dau, 0) AS BIGINT) AS dau
FROM observed_days o LEFT JOIN (SELECT activity_date, count(*) AS dau FROM user_days GROUP BY 1) d USING (activity_date)
