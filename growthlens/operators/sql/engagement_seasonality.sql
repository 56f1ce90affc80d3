-- engagement_seasonality: the query's result in DuckDB SQL over the clean and fact tables.
SELECT month_of_year, months_observed, mean_value, mean_value / avg(mean_value) OVER () AS seasonal_index
FROM (SELECT CAST(month(month) AS INTEGER) AS month_of_year, count(*) AS months_observed, avg(avg_dau) AS mean_value
      FROM stickiness_rows WHERE days = day(last_day(month)) GROUP BY 1) x
