-- typed_projection: every landed insights_ad row typed as the ad fact, before any replacement.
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
)
SELECT
    ad_id AS ad_id,
    date AS date,
    md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR)])) AS _row_id,
    CASE WHEN regexp_full_match(account_id, '[+-]?[0-9]+') THEN TRY_CAST(account_id AS BIGINT) END AS account_id,
    CASE WHEN regexp_full_match(clicks, '[+-]?[0-9]+') THEN TRY_CAST(clicks AS BIGINT) END AS clicks,
    CASE WHEN regexp_full_match(impressions, '[+-]?[0-9]+') THEN TRY_CAST(impressions AS BIGINT) END AS impressions,
    CASE WHEN regexp_full_match(spend, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spend AS DOUBLE) END AS spend,
    run_id AS run_id
FROM typed
