-- conversion_funnel_by_channel: the query's result in DuckDB SQL over the clean and fact tables.
WITH returned AS (
    SELECT DISTINCT d.user_id FROM user_days d JOIN user_profile p USING (user_id)
    WHERE d.activity_date > p.registration_date
)
SELECT channel, users, returned, payers, repeat_payers,
       returned::DOUBLE / nullif(users, 0) AS returned_share,
       payers::DOUBLE / nullif(users, 0) AS payer_share,
       repeat_payers::DOUBLE / nullif(users, 0) AS repeat_share
FROM (SELECT f.channel, count(*) AS users, count(r.user_id) AS returned,
             count(*) FILTER (WHERE f.orders >= 1) AS payers,
             count(*) FILTER (WHERE f.orders >= 2) AS repeat_payers
      FROM user_facts f LEFT JOIN returned r USING (user_id) GROUP BY f.channel) x
