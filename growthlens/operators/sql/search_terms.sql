-- search_terms: the query's result in DuckDB SQL over the clean and fact tables.
WITH searches AS (
    SELECT event_id, user_id, event_ts,
           trim(regexp_replace(lower(replace(split_part(substr(page, 11), '&', 1), '+', ' ')), '\s+', ' ', 'g')) AS term
    FROM c_activity WHERE event_type = 'search' AND starts_with(page, '/search?q=')
),
found AS (
    SELECT DISTINCT s.event_id FROM searches s JOIN c_activity v
      ON v.user_id = s.user_id AND v.event_type = 'product_view'
     AND v.event_ts > s.event_ts AND v.event_ts <= s.event_ts + INTERVAL 30 MINUTE
)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users, count(f.event_id) AS found,
       count(f.event_id)::DOUBLE / count(*) AS found_share
FROM searches s LEFT JOIN found f USING (event_id) WHERE term <> '' GROUP BY term
