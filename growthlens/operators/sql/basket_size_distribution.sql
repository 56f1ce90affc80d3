-- basket_size_distribution: the query's result in DuckDB SQL over the clean and fact tables.
SELECT basket_lines, count(*) AS orders, count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       avg(revenue::DOUBLE) AS avg_revenue
FROM (SELECT f.order_id, f.revenue, CAST(coalesce(n.lines, 0) AS BIGINT) AS basket_lines
      FROM order_facts f LEFT JOIN (SELECT order_id, count(*) AS lines FROM c_lines GROUP BY 1) n USING (order_id)) x
GROUP BY basket_lines
