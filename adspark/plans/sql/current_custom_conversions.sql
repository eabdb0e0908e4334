-- current_custom_conversions: the current version of every custom conversion.
WITH
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM custom_conversion_snapshots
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
hashed AS (
    SELECT *, md5(to_json([CAST(account_id AS VARCHAR), CAST(id AS VARCHAR), CAST(name AS VARCHAR), CAST(creation_time AS VARCHAR), CAST(last_fired_time AS VARCHAR)])) AS _row_id FROM runs
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, run_id ORDER BY _time_extracted DESC, _row_id DESC) AS _rn
        FROM hashed
    ) WHERE _rn = 1
),
changes AS (
    SELECT *, lag(_row_id) OVER (PARTITION BY id ORDER BY run_id) AS _prev FROM newest
),
opened AS (
    SELECT * FROM changes WHERE _prev IS NULL OR _prev <> _row_id
),
versions AS (
    SELECT *,
        _time_extracted AS effective_from,
        lead(_time_extracted) OVER (PARTITION BY id ORDER BY run_id) AS effective_to
    FROM opened
),
history AS (
SELECT account_id, id, name, creation_time, last_fired_time, tenant, effective_from, effective_to, effective_to IS NULL AS is_current, _row_id
FROM versions
)
SELECT * FROM history WHERE is_current
