-- roas_by_window: value over spend per campaign over three months, overall and per window.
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
exploded AS (
    SELECT *, unnest(CASE WHEN json_valid(action_values) AND json_type(action_values) = 'ARRAY'
                          THEN json_extract(action_values, '$[*]') END) AS _e
    FROM kept
),
actions AS (
    SELECT * EXCLUDE (_e),
        json_extract_string(_e, '$.action_type') AS action_type,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$.value'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$.value') AS DOUBLE) END AS value,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$.inline'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$.inline') AS DOUBLE) END AS inline,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$."7d_click"'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$."7d_click"') AS DOUBLE) END AS _7_d_click,
        CASE WHEN regexp_full_match(json_extract_string(_e, '$."1d_view"'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(_e, '$."1d_view"') AS DOUBLE) END AS _1_d_view
    FROM exploded
    WHERE json_type(_e) = 'OBJECT' AND json_extract_string(_e, '$.action_type') IS NOT NULL
),
mcv AS (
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
FROM actions
),
spend AS (
    SELECT campaign_id, sum(spend) AS total_spend FROM mcr WHERE date >= DATE '2026-07-15' - INTERVAL 3 MONTH GROUP BY campaign_id
),
value AS (
    SELECT campaign_id, sum(value) AS total_value, sum(inline) AS inline_value,
        sum(_7_d_click) AS click_attributed_value, sum(_1_d_view) AS view_attributed_value
    FROM mcv WHERE date >= DATE '2026-07-15' - INTERVAL 3 MONTH GROUP BY campaign_id
)
SELECT campaign_id, total_spend, total_value, inline_value, click_attributed_value, view_attributed_value,
    CASE WHEN total_spend <> 0 THEN CAST(total_value AS DOUBLE) / total_spend END AS overall_roas,
    CASE WHEN total_spend <> 0 THEN CAST(inline_value AS DOUBLE) / total_spend END AS inline_roas,
    CASE WHEN total_spend <> 0 THEN CAST(click_attributed_value AS DOUBLE) / total_spend END AS click_roas,
    CASE WHEN total_spend <> 0 THEN CAST(view_attributed_value AS DOUBLE) / total_spend END AS view_roas
FROM spend JOIN value USING (campaign_id)
WHERE total_spend > 0
ORDER BY overall_roas DESC
