-- average_order_value: the query's result in DuckDB SQL over the clean and fact tables.
SELECT count(*) AS orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       sum(revenue)::DOUBLE / nullif(count(*), 0) AS aov FROM order_facts
