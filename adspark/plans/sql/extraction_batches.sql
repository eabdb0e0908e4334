-- extraction_batches: one row per extraction batch of insights_ad, batches split where a gap,
-- cut to whole seconds, exceeds 120 s.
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
)
SELECT
    run_id,
    min(_time_extracted) AS first_extracted,
    max(_time_extracted) AS last_extracted,
    count(*) AS row_count,
    min(TRY_CAST(date_start AS DATE)) AS min_date,
    max(TRY_CAST(date_start AS DATE)) AS max_date,
    count(DISTINCT account_id) AS account_count
FROM runs
GROUP BY run_id
