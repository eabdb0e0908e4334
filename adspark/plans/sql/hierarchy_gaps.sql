-- hierarchy_gaps: ads that reach no account, and the first record missing on the way.
WITH
fact AS (
    SELECT ad_id, min(date) AS first_date, max(date) AS last_date, sum(spend) AS spend,
        CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
    FROM @ad_report GROUP BY ad_id
)
SELECT f.ad_id,
    CASE WHEN a.id IS NULL THEN 'ad' WHEN s.id IS NULL THEN 'ad_set' WHEN c.id IS NULL THEN 'campaign' ELSE 'account' END AS missing_link,
    CASE WHEN a.id IS NULL THEN f.ad_id WHEN s.id IS NULL THEN CAST(a.ad_set_id AS VARCHAR)
        WHEN c.id IS NULL THEN CAST(s.campaign_id AS VARCHAR) ELSE CAST(c.account_id AS VARCHAR) END AS missing_id,
    f.first_date, f.last_date, f.spend, f.clicks, f.impressions
FROM fact f
LEFT JOIN @ad_history a ON CAST(a.id AS VARCHAR) = f.ad_id
LEFT JOIN @ad_set_history s ON s.id = a.ad_set_id
LEFT JOIN @campaign_history c ON CAST(c.id AS VARCHAR) = CAST(s.campaign_id AS VARCHAR)
WHERE a.id IS NULL OR s.id IS NULL OR c.id IS NULL OR c.account_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM @account_history n WHERE CAST(n.account_id AS VARCHAR) = CAST(c.account_id AS VARCHAR))
