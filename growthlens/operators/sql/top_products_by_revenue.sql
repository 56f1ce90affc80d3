-- top_products_by_revenue: the query's result in DuckDB SQL over the clean and fact tables.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       t.product_id, p.category, p.title, t.units, t.revenue
FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM paid_lines GROUP BY product_id ORDER BY revenue DESC, product_id LIMIT 20) t
LEFT JOIN c_products p USING (product_id)
