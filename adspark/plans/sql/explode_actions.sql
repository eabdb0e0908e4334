-- explode_actions: one typed row per action element of every landed insights_ad row.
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
exploded AS (
    SELECT *, unnest(CASE WHEN json_valid(actions) AND json_type(actions) = 'ARRAY'
                          THEN json_extract(actions, '$[*]') END) AS _e
    FROM typed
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
)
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
FROM actions
