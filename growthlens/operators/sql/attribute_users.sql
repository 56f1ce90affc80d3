-- attribute_users: the query's result in DuckDB SQL over the clean and fact tables.
SELECT * FROM attribution
