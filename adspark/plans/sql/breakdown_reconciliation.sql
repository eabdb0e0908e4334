-- breakdown_reconciliation: each daily breakdown fact beside the ad fact, per account and date.
WITH
ad AS (
    SELECT date, CAST(account_id AS VARCHAR) AS account_id, sum(spend) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions
    FROM @ad_report GROUP BY 1, 2
),
facts AS (
    SELECT 'device' AS breakdown, date, CAST(account_id AS VARCHAR) AS account_id, spend, clicks, impressions FROM @device_report
    UNION ALL SELECT 'region', date, account_id, spend, clicks, impressions FROM @region_report
    UNION ALL SELECT 'age', date, CAST(account_id AS VARCHAR), spend, clicks, impressions FROM @age_report
    UNION ALL SELECT 'gender', date, CAST(account_id AS VARCHAR), spend, clicks, impressions FROM @gender_report
    UNION ALL SELECT 'dma', date, CAST(account_id AS VARCHAR), spend, clicks, impressions FROM @dma_report
    UNION ALL SELECT 'platform', date, CAST(account_id AS VARCHAR), spend, clicks, impressions FROM @platform_report
),
part AS (
    SELECT breakdown, date, account_id, sum(spend) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions FROM facts GROUP BY ALL
),
whole AS (SELECT b.breakdown, ad.* FROM ad, (SELECT unnest(['device', 'region', 'age', 'gender', 'dma', 'platform']) AS breakdown) b)
SELECT coalesce(w.breakdown, p.breakdown) AS breakdown, coalesce(w.date, p.date) AS date, coalesce(w.account_id, p.account_id) AS account_id,
    w.spend AS ad_spend, p.spend, CAST(w.clicks AS BIGINT) AS ad_clicks, CAST(p.clicks AS BIGINT) AS clicks,
    CAST(w.impressions AS BIGINT) AS ad_impressions, CAST(p.impressions AS BIGINT) AS impressions,
    CASE WHEN w.spend <> 0 THEN p.spend / w.spend END AS spend_coverage
FROM whole w FULL JOIN part p
    ON w.breakdown = p.breakdown AND w.date = p.date AND w.account_id IS NOT DISTINCT FROM p.account_id
