-- ad_image_history: versions of each ad image; the landed run_id is carried, not tracked.
WITH
images_renamed AS (
    SELECT * EXCLUDE (run_id), run_id AS run_id_landed FROM image_snapshots
),
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM images_renamed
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
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(account_id AS VARCHAR), CAST(created_time AS VARCHAR), CAST(creatives AS VARCHAR), CAST(hash AS VARCHAR), CAST(height AS VARCHAR), CAST(is_associated_creatives_in_adgroups AS VARCHAR), CAST(name AS VARCHAR), CAST(original_height AS VARCHAR), CAST(original_width AS VARCHAR), CAST(permalink_url AS VARCHAR), CAST(status AS VARCHAR), CAST(updated_time AS VARCHAR), CAST(url AS VARCHAR), CAST(url_128 AS VARCHAR), CAST(width AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM runs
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
)
SELECT id, account_id, created_time, creatives, hash, height, is_associated_creatives_in_adgroups, name, original_height, original_width, permalink_url, status, updated_time, url, url_128, width, run_id_landed AS run_id, tenant, effective_from, effective_to, effective_to IS NULL AS is_current, _row_id
FROM versions
