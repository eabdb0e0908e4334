-- report_ad_creative: ad-days with names, campaign dates, the ad's creative and its image, and two pivoted sums.
WITH
days AS (
    SELECT date, ad_id, sum(spend) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
    FROM @ad_report GROUP BY date, ad_id
),
clicked AS (SELECT ad_id, date, sum(value) AS v FROM @ad_report_actions WHERE action_type = 'link_click' GROUP BY ALL),
bought AS (SELECT ad_id, date, sum(value) AS v FROM @ad_report_action_values WHERE action_type = 'purchase' GROUP BY ALL),
times AS (
    SELECT id, updated_time, name, any_value(start_time) AS start_time, any_value(stop_time) AS stop_time
    FROM campaign_snapshots GROUP BY id, updated_time, name
),
creatives AS (
    SELECT id, effective_object_story_id, body, image_hash,
        row_number() OVER (PARTITION BY id ORDER BY _time_extracted DESC) AS _rn
    FROM creative_snapshots
),
images AS (
    SELECT split_part(id, ':', 2) AS hash, permalink_url,
        row_number() OVER (PARTITION BY split_part(id, ':', 2) ORDER BY updated_time DESC NULLS LAST, _row_id DESC) AS _rn
    FROM @ad_image_history
)
SELECT d.date, d.ad_id, a.name AS ad_name, s.name AS ad_set_name, c.name AS campaign_name, n.name AS account_name,
    TRY_CAST(substr(t.start_time, 1, 10) AS DATE) AS campaign_start_date, TRY_CAST(substr(t.stop_time, 1, 10) AS DATE) AS campaign_end_date,
    a.creative_id, r.effective_object_story_id AS post_id, r.body AS post_body, i.permalink_url AS image_permalink_url, u.utm_campaign,
    true AS has_actions, true AS has_action_values, d.cost, d.clicks, d.impressions, k.v AS actions_link_click, b.v AS action_values_purchase
FROM days d
LEFT JOIN @ad_history a ON CAST(a.id AS VARCHAR) = d.ad_id
LEFT JOIN @ad_set_history s ON s.id = a.ad_set_id
LEFT JOIN @campaign_history c ON CAST(c.id AS VARCHAR) = CAST(s.campaign_id AS VARCHAR)
LEFT JOIN times t ON t.id = c.id AND t.updated_time IS NOT DISTINCT FROM c.updated_time AND t.name IS NOT DISTINCT FROM c.name
LEFT JOIN @account_history n ON CAST(n.account_id AS VARCHAR) = CAST(c.account_id AS VARCHAR)
LEFT JOIN creatives r ON r.id = a.creative_id AND r._rn = 1
LEFT JOIN images i ON i.hash = r.image_hash AND i._rn = 1
LEFT JOIN @creative_utm u ON u.id = a.creative_id
LEFT JOIN clicked k ON k.ad_id = d.ad_id AND k.date = d.date
LEFT JOIN bought b ON b.ad_id = d.ad_id AND b.date = d.date
