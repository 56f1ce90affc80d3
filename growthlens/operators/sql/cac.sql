-- cac: the query's result in DuckDB SQL over the clean and fact tables.
SELECT campaign_id, channel, spend, users, spend::DOUBLE / nullif(users, 0)::DOUBLE AS cac
FROM campaign_totals
