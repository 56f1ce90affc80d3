-- marketing_kpi_report: the query's result in DuckDB SQL over the clean and fact tables.
WITH value AS (
    SELECT campaign_id, count(*) FILTER (WHERE orders >= 1) AS payers, sum(revenue_30d) AS revenue_30d
    FROM user_facts WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT t.campaign_id, t.channel, t.campaign_type, t.spend, t.impressions, t.clicks, t.users,
       CAST(coalesce(v.payers, 0) AS BIGINT) AS payers,
       t.spend::DOUBLE * 1000 / nullif(t.impressions, 0)::DOUBLE AS cpm,
       t.spend::DOUBLE / nullif(t.clicks, 0)::DOUBLE AS cpc,
       t.clicks::DOUBLE / nullif(t.impressions, 0)::DOUBLE AS ctr,
       t.spend::DOUBLE / nullif(t.users, 0)::DOUBLE AS cac,
       (t.gross_profit - t.spend)::DOUBLE / nullif(t.spend, 0)::DOUBLE AS romi,
       coalesce(v.revenue_30d, 0)::DOUBLE / nullif(t.users, 0)::DOUBLE AS ltv_30d
FROM campaign_totals t LEFT JOIN value v USING (campaign_id)
