-- monthly_audience_report: the metric and action facts of every monthly breakdown, joined per segment.
WITH
metrics AS (
    SELECT date, account_id, 'age' AS breakdown, age AS segment, spend, clicks, impressions FROM @monthly_age_report
    UNION ALL SELECT date, account_id, 'country' AS breakdown, country AS segment, spend, clicks, impressions FROM @monthly_country_report
    UNION ALL SELECT date, account_id, 'device' AS breakdown, device_platform AS segment, spend, clicks, impressions FROM @monthly_device_report
    UNION ALL SELECT date, account_id, 'gender' AS breakdown, gender AS segment, spend, clicks, impressions FROM @monthly_gender_report
    UNION ALL SELECT date, account_id, 'impression_device' AS breakdown, impression_device AS segment, spend, clicks, impressions FROM @monthly_impression_device_report
    UNION ALL SELECT date, account_id, 'platform' AS breakdown, publisher_platform AS segment, spend, clicks, impressions FROM @monthly_platform_report
    UNION ALL SELECT date, account_id, 'region' AS breakdown, region AS segment, spend, clicks, impressions FROM @monthly_region_report
),
actions AS (
    SELECT date, account_id, 'age' AS breakdown, age AS segment, action_type, value FROM @monthly_age_report_actions
    UNION ALL SELECT date, account_id, 'country' AS breakdown, country AS segment, action_type, value FROM @monthly_country_report_actions
    UNION ALL SELECT date, account_id, 'device' AS breakdown, device_platform AS segment, action_type, value FROM @monthly_device_report_actions
    UNION ALL SELECT date, account_id, 'gender' AS breakdown, gender AS segment, action_type, value FROM @monthly_gender_report_actions
    UNION ALL SELECT date, account_id, 'impression_device' AS breakdown, impression_device AS segment, action_type, value FROM @monthly_impression_device_report_actions
    UNION ALL SELECT date, account_id, 'platform' AS breakdown, publisher_platform AS segment, action_type, value FROM @monthly_platform_report_actions
    UNION ALL SELECT date, account_id, 'region' AS breakdown, region AS segment, action_type, value FROM @monthly_region_report_actions
),
totals AS (
    SELECT date, account_id, breakdown, segment, sum(spend) AS spend, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
    FROM metrics GROUP BY ALL
),
bought AS (
    SELECT date, account_id, breakdown, segment, sum(value) AS purchases FROM actions WHERE action_type = 'purchase' GROUP BY ALL
)
SELECT t.date, t.account_id, t.breakdown, t.segment, t.spend, t.clicks, t.impressions, b.purchases,
    t.clicks / nullif(t.impressions, 0) * 100 AS ctr, t.spend / nullif(b.purchases, 0) AS cost_per_purchase,
    t.spend / nullif(sum(t.spend) OVER (PARTITION BY t.date, t.account_id, t.breakdown), 0) * 100 AS spend_share
FROM totals t LEFT JOIN bought b ON b.date = t.date AND b.breakdown = t.breakdown
    AND b.account_id IS NOT DISTINCT FROM t.account_id AND b.segment IS NOT DISTINCT FROM t.segment
