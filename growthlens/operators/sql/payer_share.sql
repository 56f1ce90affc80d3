-- payer_share: the query's result in DuckDB SQL over the clean and fact tables.
SELECT count(*) AS users, count(*) FILTER (WHERE orders >= 1) AS payers,
       count(*) FILTER (WHERE orders >= 1)::DOUBLE / nullif(count(*), 0) AS payer_share FROM user_facts
