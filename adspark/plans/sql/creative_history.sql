-- creative_history: versions of each creative. Snapshots group into runs by the 120 s gap rule;
-- each id takes its newest snapshot per run and a version opens when the tracked values change.
WITH
stamped AS (
    SELECT *, epoch_us(_time_extracted) AS _us FROM creative_snapshots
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
    SELECT *, md5(to_json([CAST(id AS VARCHAR), CAST(account_id AS VARCHAR), CAST(actor_id AS VARCHAR), CAST(asset_feed_spec AS VARCHAR), CAST(authorization_category AS VARCHAR), CAST(body AS VARCHAR), CAST(call_to_action_type AS VARCHAR), CAST(degrees_of_freedom_spec AS VARCHAR), CAST(effective_authorization_category AS VARCHAR), CAST(effective_instagram_media_id AS VARCHAR), CAST(effective_object_story_id AS VARCHAR), CAST(enable_direct_install AS VARCHAR), CAST(image_hash AS VARCHAR), CAST(image_url AS VARCHAR), CAST(instagram_permalink_url AS VARCHAR), CAST(link_og_id AS VARCHAR), CAST(link_url AS VARCHAR), CAST(name AS VARCHAR), CAST(object_id AS VARCHAR), CAST(object_story_id AS VARCHAR), CAST(object_story_spec AS VARCHAR), CAST(object_type AS VARCHAR), CAST(status AS VARCHAR), CAST(thumbnail_id AS VARCHAR), CAST(thumbnail_url AS VARCHAR), CAST(title AS VARCHAR), CAST(use_page_actor_override AS VARCHAR), CAST(video_id AS VARCHAR), CAST(tenant AS VARCHAR)])) AS _row_id FROM runs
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
SELECT id, account_id, actor_id, asset_feed_spec, authorization_category, body, call_to_action_type, degrees_of_freedom_spec, effective_authorization_category, effective_instagram_media_id, effective_object_story_id, enable_direct_install, image_hash, image_url, instagram_permalink_url, link_og_id, link_url, name, object_id, object_story_id, object_story_spec, object_type, status, thumbnail_id, thumbnail_url, title, use_page_actor_override, video_id, tenant, effective_from, effective_to, effective_to IS NULL AS is_current, _row_id
FROM versions
