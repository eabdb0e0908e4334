-- report_monthly_campaign: campaign-month stats with names, a link-click pivot and a purchase-value
-- pivot; last_synced_at is the run time.
WITH
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM insights_campaign_month
),
gapped AS (
    SELECT *,
        CASE WHEN lag(_us) OVER (ORDER BY _us) IS NULL
              OR _us - lag(_us) OVER (ORDER BY _us) >= 121000000 THEN 1 ELSE 0 END AS _start
    FROM stamped
),
runs AS (
    SELECT * EXCLUDE (_start),
        CAST(sum(_start) OVER (ORDER BY _us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_id
    FROM gapped
),
typed AS (
    SELECT *, CAST(date_start AS DATE) AS date, account_id AS _scope
    FROM runs
),
bounds AS (
    SELECT run_id, min(date) AS lo, max(date) AS hi FROM typed GROUP BY run_id
),
scope AS (
    SELECT DISTINCT t.run_id, t._scope, b.lo, b.hi
    FROM typed t JOIN bounds b USING (run_id)
    WHERE t._scope IS NOT NULL
),
kept AS (
    SELECT * FROM typed t
    WHERE NOT EXISTS (
        SELECT 1 FROM scope s
        WHERE s._scope = t._scope AND s.run_id > t.run_id AND t.date BETWEEN s.lo AND s.hi
    )
),
mcr AS (
SELECT
    campaign_id AS campaign_id,
    date AS date,
    md5(to_json([CAST(campaign_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR)])) AS _row_id,
    account_id AS account_id,
    account_name AS account_name,
    campaign_name AS campaign_name,
    CASE WHEN regexp_full_match(clicks, '[+-]?[0-9]+') THEN TRY_CAST(clicks AS BIGINT) END AS clicks,
    CASE WHEN regexp_full_match(impressions, '[+-]?[0-9]+') THEN TRY_CAST(impressions AS BIGINT) END AS impressions,
    CASE WHEN regexp_full_match(spend, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spend AS DOUBLE) END AS spend,
    CASE WHEN regexp_full_match(reach, '[+-]?[0-9]+') THEN TRY_CAST(reach AS BIGINT) END AS reach,
    CASE WHEN regexp_full_match(frequency, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(frequency AS DOUBLE) END AS frequency,
    run_id AS run_id,
    now() AS _loaded_at
FROM kept
),
a_exploded AS (
    SELECT *, unnest(CASE WHEN json_valid(actions) AND json_type(actions) = 'ARRAY'
                          THEN json_extract(actions, '$[*]') END) AS _e
    FROM kept
),
a_actions AS (
    SELECT * EXCLUDE (_e),
        json_extract_string(_e, '$.action_type') AS action_type,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$.value'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$.value') AS DOUBLE) END AS value,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$.inline'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$.inline') AS DOUBLE) END AS inline,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$."7d_click"'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$."7d_click"') AS DOUBLE) END AS _7_d_click,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$."1d_view"'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$."1d_view"') AS DOUBLE) END AS _1_d_view
    FROM a_exploded
    WHERE json_type(_e) = 'OBJECT' AND json_extract_string(_e, '$.action_type') IS NOT NULL
),
acts AS (
SELECT
    campaign_id AS campaign_id,
    date AS date,
    md5(to_json([CAST(campaign_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR), CAST(action_type AS VARCHAR)])) AS _row_id,
    account_id AS account_id,
    action_type AS action_type,
    value AS value,
    inline AS inline,
    _7_d_click AS _7_d_click,
    _1_d_view AS _1_d_view
FROM a_actions
),
v_exploded AS (
    SELECT *, unnest(CASE WHEN json_valid(action_values) AND json_type(action_values) = 'ARRAY'
                          THEN json_extract(action_values, '$[*]') END) AS _e
    FROM kept
),
v_actions AS (
    SELECT * EXCLUDE (_e),
        json_extract_string(_e, '$.action_type') AS action_type,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$.value'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$.value') AS DOUBLE) END AS value,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$.inline'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$.inline') AS DOUBLE) END AS inline,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$."7d_click"'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$."7d_click"') AS DOUBLE) END AS _7_d_click,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$."1d_view"'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$."1d_view"') AS DOUBLE) END AS _1_d_view
    FROM v_exploded
    WHERE json_type(_e) = 'OBJECT' AND json_extract_string(_e, '$.action_type') IS NOT NULL
),
vals AS (
SELECT
    campaign_id AS campaign_id,
    date AS date,
    md5(to_json([CAST(campaign_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR), CAST(action_type AS VARCHAR)])) AS _row_id,
    account_id AS account_id,
    action_type AS action_type,
    value AS value,
    inline AS inline,
    _7_d_click AS _7_d_click,
    _1_d_view AS _1_d_view
FROM v_actions
),
campaigns AS (
WITH
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(name AS VARCHAR), CAST(account_id AS VARCHAR), CAST(updated_time AS VARCHAR), CAST(created_time AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM campaign_snapshots
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_time DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT id, name, account_id, updated_time, created_time, tenant, _row_id
FROM ranked
WHERE _rn = 1
),
accounts AS (
WITH
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(account_id AS VARCHAR), CAST(created_time AS VARCHAR), CAST(name AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM account_snapshots
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _time_extracted DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT id, CAST(account_id AS BIGINT) AS account_id, created_time, name, tenant, _row_id
FROM ranked
WHERE _rn = 1
),
stats AS (
    SELECT date, campaign_id, account_id, sum(spend) AS cost, sum(clicks) AS clicks, sum(impressions) AS impressions,
        sum(reach) AS reach, sum(frequency) AS frequency
    FROM mcr GROUP BY date, campaign_id, account_id
),
pa AS (
    SELECT campaign_id, date, sum(CASE WHEN action_type = 'link_click' THEN value END) AS actions_link_click
    FROM acts WHERE action_type IN ('link_click', 'purchase') GROUP BY campaign_id, date
),
pv AS (
    SELECT campaign_id, date, sum(CASE WHEN action_type = 'purchase' THEN value END) AS action_values_purchase
    FROM vals WHERE action_type IN ('link_click', 'purchase') GROUP BY campaign_id, date
),
api AS (
    SELECT s.*, pa.actions_link_click, pv.action_values_purchase, c.name AS campaign_name, ac.name AS account_name,
        (SELECT max(date) FROM mcr) AS last_data_date, now() AS last_synced_at
    FROM stats s
    LEFT JOIN pa ON s.campaign_id = pa.campaign_id AND s.date = pa.date
    LEFT JOIN pv ON s.campaign_id = pv.campaign_id AND s.date = pv.date
    LEFT JOIN campaigns c ON s.campaign_id = c.id
    LEFT JOIN accounts ac ON c.account_id = CAST(ac.account_id AS VARCHAR)
)
SELECT date, campaign_id, campaign_name, account_id, account_name, sum(cost) AS cost,
    CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    CAST(sum(reach) AS BIGINT) AS reach, sum(frequency) AS frequency,
    sum(actions_link_click) AS actions_link_click, sum(action_values_purchase) AS action_values_purchase,
    max(last_data_date) AS last_data_date, max(last_synced_at) AS last_synced_at
FROM api
GROUP BY date, campaign_id, campaign_name, account_id, account_name
