-- activity_segments: the query's result in DuckDB SQL over the clean and fact tables.
SELECT user_id, active_days, CASE WHEN active_days <= 0 THEN 'inactive' WHEN active_days < 8 THEN 'light'
            WHEN active_days < 15 THEN 'regular' ELSE 'power' END AS segment FROM user_facts
