-- action_attribution: share of actions per attribution window and action type over twelve months.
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
exploded AS (
    SELECT *, unnest(CASE WHEN json_valid(actions) AND json_type(actions) = 'ARRAY'
                          THEN json_extract(actions, '$[*]') END) AS _e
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
mca AS (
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
sums AS (
    SELECT action_type, sum(value) AS total_actions, sum(inline) AS inline_actions, sum(_7_d_click) AS click_attributed, sum(_1_d_view) AS view_attributed
    FROM mca WHERE date >= DATE '2026-07-15' - INTERVAL 12 MONTH
    GROUP BY action_type
)
SELECT action_type, total_actions, inline_actions, click_attributed, view_attributed,
    CASE WHEN total_actions <> 0 THEN CAST(inline_actions AS DOUBLE) / total_actions END * 100 AS inline_percentage,
    CASE WHEN total_actions <> 0 THEN CAST(click_attributed AS DOUBLE) / total_actions END * 100 AS click_attribution_percentage,
    CASE WHEN total_actions <> 0 THEN CAST(view_attributed AS DOUBLE) / total_actions END * 100 AS view_attribution_percentage
FROM sums WHERE total_actions > 0
ORDER BY total_actions DESC
