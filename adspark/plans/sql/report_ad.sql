-- report_ad: ad-day stats with hierarchy names, name taxonomy and purchase pivots, campaigns
-- containing 'Awareness' (or unnamed) left out, grouped by date, account and taxonomy.
WITH
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM insights_ad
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
    SELECT *, CAST(date_start AS DATE) AS date, CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS _scope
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
fact AS (
SELECT
    ad_id AS ad_id,
    date AS date,
    md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR)])) AS _row_id,
    CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS account_id,
    CASE WHEN regexp_full_match(clicks, '[+-]?[0-9]+') THEN TRY_CAST(clicks AS BIGINT) END AS clicks,
    CASE WHEN regexp_full_match(impressions, '[+-]?[0-9]+') THEN TRY_CAST(impressions AS BIGINT) END AS impressions,
    CASE WHEN regexp_full_match(spend, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spend AS DOUBLE) END AS spend,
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
    ad_id AS ad_id,
    date AS date,
    md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR), CAST(action_type AS VARCHAR)])) AS _row_id,
    CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS account_id,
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
    ad_id AS ad_id,
    date AS date,
    md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR), CAST(action_type AS VARCHAR)])) AS _row_id,
    CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS account_id,
    action_type AS action_type,
    value AS value,
    inline AS inline,
    _7_d_click AS _7_d_click,
    _1_d_view AS _1_d_view
FROM v_actions
),
ads AS (
WITH
prepared AS (
    SELECT *, CASE WHEN json_valid(creative) AND json_type(creative, '$.id') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(creative, '$.id') END AS creative_id FROM ad_snapshots
),
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(account_id AS VARCHAR), CAST(campaign_id AS VARCHAR), CAST(adset_id AS VARCHAR), CAST(creative_id AS VARCHAR), CAST(updated_time AS VARCHAR), CAST(created_time AS VARCHAR), CAST(name AS VARCHAR), CAST(effective_status AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM prepared
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY updated_time DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT CAST(id AS BIGINT) AS id, CAST(account_id AS BIGINT) AS account_id, CAST(campaign_id AS BIGINT) AS campaign_id, CAST(adset_id AS BIGINT) AS ad_set_id, creative_id, updated_time, created_time, name, effective_status, tenant, _row_id
FROM ranked
WHERE _rn = 1
),
adsets AS (
WITH
hashed AS (
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(name AS VARCHAR), CAST(account_id AS VARCHAR), CAST(updated_time AS VARCHAR), CAST(campaign_id AS VARCHAR), CAST(created_time AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM adset_snapshots
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY updated_time DESC NULLS LAST, _row_id DESC) AS _rn
    FROM hashed
)
SELECT CAST(id AS BIGINT) AS id, name, CAST(account_id AS BIGINT) AS account_id, updated_time, CAST(campaign_id AS BIGINT) AS campaign_id, created_time, tenant, _row_id
FROM ranked
WHERE _rn = 1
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
    SELECT date, ad_id, sum(spend) AS cost, sum(clicks) AS clicks, sum(impressions) AS impressions
    FROM fact GROUP BY date, ad_id
),
pa AS (
    SELECT ad_id, date, sum(CASE WHEN action_type = 'purchase' THEN value END) AS actions_purchase
    FROM acts WHERE action_type = 'purchase' GROUP BY ad_id, date
),
pv AS (
    SELECT ad_id, date, sum(CASE WHEN action_type = 'purchase' THEN value END) AS action_values_purchase
    FROM vals WHERE action_type = 'purchase' GROUP BY ad_id, date
),
api AS (
    SELECT s.date, s.ad_id, s.cost, s.clicks, s.impressions, pa.actions_purchase, pv.action_values_purchase,
        st.name AS ad_set_name, c.name AS campaign_name, ac.account_id AS account_id, ac.name AS account_name
    FROM stats s
    LEFT JOIN pa ON s.ad_id = pa.ad_id AND s.date = pa.date
    LEFT JOIN pv ON s.ad_id = pv.ad_id AND s.date = pv.date
    LEFT JOIN ads a ON s.ad_id = CAST(a.id AS VARCHAR)
    LEFT JOIN adsets st ON CAST(a.ad_set_id AS VARCHAR) = CAST(st.id AS VARCHAR)
    LEFT JOIN campaigns c ON CAST(st.campaign_id AS VARCHAR) = c.id
    LEFT JOIN accounts ac ON c.account_id = CAST(ac.account_id AS VARCHAR)
),
tax AS (
    SELECT *,
        regexp_replace(string_split(campaign_name, '|')[1], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_pos_1,
        regexp_replace(string_split(campaign_name, '|')[2], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_pos_2,
        regexp_replace(string_split(ad_set_name, '_')[1], '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ad_set_pos_1
    FROM api
)
SELECT date, account_id, account_name, campaign_name, campaign_pos_1, campaign_pos_2, ad_set_pos_1,
    sum(cost) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
    sum(actions_purchase) AS actions_purchase, sum(action_values_purchase) AS action_values_purchase
FROM tax
WHERE regexp_matches(campaign_name, 'Awareness') = false
GROUP BY date, account_id, account_name, campaign_name, campaign_pos_1, campaign_pos_2, ad_set_pos_1
