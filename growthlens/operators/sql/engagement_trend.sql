-- engagement_trend: the query's result in DuckDB SQL over the clean and fact tables.
SELECT month, days, avg_dau, mau, stickiness,
       avg_dau / nullif(lag(avg_dau) OVER w, 0) - 1 AS avg_dau_change,
       mau::DOUBLE / nullif(lag(mau) OVER w, 0) - 1 AS mau_change,
       stickiness / nullif(lag(stickiness) OVER w, 0) - 1 AS stickiness_change
FROM stickiness_rows WINDOW w AS (ORDER BY month)
