-- creative_utm: query parameters of each creative's first landing URL, from its newest snapshot.
WITH
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY _time_extracted DESC, md5(to_json([asset_feed_spec_link_urls])) DESC) AS _rn
        FROM creative_snapshots
    ) WHERE _rn = 1
),
urls AS (
    SELECT id,
        CASE WHEN json_valid(asset_feed_spec_link_urls)
              AND json_type(asset_feed_spec_link_urls, '$[0].website_url') NOT IN ('OBJECT', 'ARRAY')
             THEN json_extract_string(asset_feed_spec_link_urls, '$[0].website_url') END AS website_url
    FROM newest
),
queries AS (
    SELECT *, CASE WHEN strpos(website_url, '?') > 0 THEN regexp_extract(website_url, '^[^?]*\?([^#]*)', 1) END AS _q
    FROM urls
),
entries AS (
    SELECT *,
        list_transform(
            list_filter(string_split(_q, '&'), lambda p: p <> ''),
            lambda p: {'key': url_decode(replace(split_part(p, '=', 1), '+', '%2B')),
                        'value': CASE WHEN strpos(p, '=') > 0 THEN url_decode(replace(substr(p, strpos(p, '=') + 1), '+', '%2B')) ELSE '' END}
        ) AS _e
    FROM queries
),
maps AS (
    SELECT id, website_url,
        CASE WHEN _q IS NOT NULL THEN map_from_entries(
            list_filter(_e, lambda x, i: list_position(list_transform(_e, lambda y: y.key), x.key) = i)) END AS parsed_utms
    FROM entries
)
SELECT id, website_url, parsed_utms, parsed_utms['utm_campaign'] AS utm_campaign FROM maps
