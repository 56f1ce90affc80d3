-- gross_profit: the query's result in DuckDB SQL over the clean and fact tables.
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(cogs), 0) AS DECIMAL(38,2)) AS cogs,
       CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(38,2)) AS gross_profit FROM order_facts
