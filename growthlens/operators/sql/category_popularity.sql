-- category_popularity: the query's result in DuckDB SQL over the clean and fact tables.
SELECT category, units, orders, CAST(dense_rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank
FROM (SELECT category, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
      FROM paid_lines GROUP BY category) x
