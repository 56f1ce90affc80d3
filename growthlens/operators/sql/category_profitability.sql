-- category_profitability: the query's result in DuckDB SQL over the clean and fact tables.
SELECT category, revenue, gross_profit, gross_profit::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin,
       CAST(dense_rank() OVER (ORDER BY gross_profit DESC) AS INTEGER) AS rank
FROM (SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(revenue) - sum(quantity * coalesce(unit_cost, 0)) AS DECIMAL(38,2)) AS gross_profit
      FROM paid_lines GROUP BY category) x
