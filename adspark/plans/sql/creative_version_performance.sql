-- creative_version_performance: ad results per creative version that was live when the day ended.
WITH
fact AS (SELECT * EXCLUDE (_loaded_at) FROM @ad_report),
purchases AS (SELECT ad_id, date, sum(value) AS v FROM @ad_report_actions WHERE action_type = 'purchase' GROUP BY ALL),
amounts AS (SELECT ad_id, date, sum(value) AS v FROM @ad_report_action_values WHERE action_type = 'purchase' GROUP BY ALL),
days AS (
    SELECT ad_id, date, sum(spend) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions FROM fact GROUP BY ad_id, date
),
placed AS (
    SELECT d.*, a.creative_id, v.effective_from, v.call_to_action_type, v.title, p.v AS purchases, m.v AS purchase_value
    FROM days d
    LEFT JOIN @ad_history a ON d.ad_id = CAST(a.id AS VARCHAR)
    LEFT JOIN @creative_history v ON v.id = a.creative_id
        AND v.effective_from < CAST(d.date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
        AND (v.effective_to IS NULL OR v.effective_to >= CAST(d.date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
    LEFT JOIN purchases p ON p.ad_id = d.ad_id AND p.date = d.date
    LEFT JOIN amounts m ON m.ad_id = d.ad_id AND m.date = d.date
)
SELECT creative_id, effective_from, max(call_to_action_type) AS call_to_action_type, max(title) AS title,
    count(DISTINCT date) AS days, count(DISTINCT ad_id) AS ads, sum(spend) AS spend,
    CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    sum(purchases) AS purchases, sum(purchase_value) AS purchase_value,
    CASE WHEN sum(spend) <> 0 THEN sum(purchase_value) / sum(spend) END AS roas
FROM placed
GROUP BY creative_id, effective_from
