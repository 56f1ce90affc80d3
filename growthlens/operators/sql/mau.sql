-- mau: the query's result in DuckDB SQL over the clean and fact tables.
SELECT month, CAST(mau AS BIGINT) AS mau FROM monthly
