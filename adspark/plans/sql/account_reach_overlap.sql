-- account_reach_overlap: weekly and monthly reach beside the summed daily reach.
WITH
daily AS (SELECT DISTINCT * FROM @daily_publisher_platform_account_report),
periods AS (
    SELECT 'week' AS period, * REPLACE (CAST(account_id AS VARCHAR) AS account_id) FROM (SELECT DISTINCT * FROM @weekly_publisher_platform_account_report)
    UNION ALL BY NAME SELECT 'month' AS period, * REPLACE (CAST(account_id AS VARCHAR) AS account_id) FROM (SELECT DISTINCT * FROM @monthly_publisher_platform_account_report)
),
summed AS (
    SELECT period, date, account_id, publisher_platform, CAST(sum(reach) AS BIGINT) AS reach,
        CAST(sum(impressions) AS BIGINT) AS impressions, sum(spend) AS spend
    FROM periods GROUP BY ALL
)
SELECT p.period, p.date, p.account_id, p.publisher_platform, p.reach, p.impressions, p.spend,
    CAST(sum(d.reach) AS BIGINT) AS daily_reach, CAST(sum(d.impressions) AS BIGINT) AS daily_impressions, count(DISTINCT d.date) AS days,
    CASE WHEN p.reach <> 0 THEN sum(d.reach) / p.reach END AS reach_overlap
FROM summed p LEFT JOIN daily d ON d.account_id = p.account_id AND d.publisher_platform = p.publisher_platform
    AND CASE WHEN p.period = 'week' THEN d.date BETWEEN p.date AND p.date + 6 ELSE date_trunc('month', d.date) = date_trunc('month', p.date) END
GROUP BY p.period, p.date, p.account_id, p.publisher_platform, p.reach, p.impressions, p.spend
