-- explode_pairs: one typed row per type:count pair of every landed insights_region row.
WITH
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM insights_region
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
pieces AS (
    SELECT *, unnest(string_split(conversions, ',')) AS _p FROM typed
),
pairs AS (
    SELECT * EXCLUDE (_p), split_part(_p, ':', 1) AS conversion_type, CASE WHEN regexp_full_match(split_part(_p, ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part(_p, ':', 2) AS BIGINT) END AS conversion_count
    FROM pieces
)
SELECT
    ad_id AS ad_id,
    date AS date,
    account_id AS account_id,
    conversion_type AS conversion_type,
    conversion_count AS conversion_count,
    region AS region,
    tenant AS tenant,
    md5(to_json([CAST(ad_id AS VARCHAR), strftime(date, '%Y-%m-%d'), CAST(account_id AS VARCHAR), CAST(region AS VARCHAR), CAST(conversion_type AS VARCHAR)])) AS _row_id,
    _time_extracted AS _synced
FROM pairs
