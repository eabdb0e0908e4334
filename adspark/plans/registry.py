"""Registry of every fact and entity table the engine can load.

Each insights feed yields one metric fact plus up to four action facts (one
per JSON action column) or pair facts. The specs are built from a few feed
shapes rather than written out one by one.
"""

from __future__ import annotations

from dataclasses import replace

from adspark.plans.specs import ACTION_COLUMNS, EntitySpec, FactSpec

JSON_COLUMNS = ("actions", "action_values", "conversions", "conversion_values")
AD_METRICS = ("clicks", "impressions", "spend")
ACCOUNT_METRICS = ("impressions", "reach", "spend", "clicks", "frequency")


def _ad_breakdown_feed(
    report: str,
    landing: str,
    breakdown: str,
    *,
    synced: bool = True,
    account_type: str = "bigint",
    json_columns: tuple[str, ...] = JSON_COLUMNS,
    pair_columns: tuple[tuple[str, str], ...] = (),
    feed: str | None = None,
) -> list[FactSpec]:
    """Specs of an ad-level feed broken down by one column, carrying tenant.

    ``feed`` selects the rows of one feed from a landing table that several share.
    """
    text = account_type == "string"
    head = ("ad_id", "date", "_row_id") + (("_synced",) if synced else ()) + ("account_id",)
    specs = [
        FactSpec(
            name=report,
            landing=landing,
            columns=head + AD_METRICS + (breakdown, "tenant"),
            hash_fields=("ad_id", "date", "account_id", breakdown),
            account_type=account_type,
            scope_as_text=text,
        )
    ]
    for column in json_columns:
        specs.append(
            FactSpec(
                name=f"{report}_{column}",
                landing=landing,
                columns=head + ACTION_COLUMNS + (breakdown, "tenant"),
                hash_fields=("ad_id", "date", "account_id", "action_type", breakdown),
                shape="actions",
                source_column=column,
                account_type=account_type,
                scope_as_text=text,
            )
        )
    for column, value in pair_columns:
        specs.append(
            FactSpec(
                name=f"{report}_{column}",
                landing=landing,
                columns=("ad_id", "date", "account_id", "conversion_type", value, breakdown, "tenant", "_row_id", "_synced"),
                hash_fields=("ad_id", "date", "account_id", breakdown, "conversion_type"),
                shape="pairs",
                source_column=column,
                account_type=account_type,
                scope_as_text=text,
            )
        )
    return [replace(s, feed=feed, feed_column=breakdown if feed else None) for s in specs]


def _ad_feed() -> list[FactSpec]:
    specs = [
        FactSpec(
            name="ad_report",
            landing="insights_ad",
            columns=("ad_id", "date", "_row_id", "account_id") + AD_METRICS + ("run_id", "_loaded_at"),
            hash_fields=("ad_id", "date", "account_id"),
            required=("ad_id", "date"),
        )
    ]
    for column in JSON_COLUMNS:
        specs.append(
            FactSpec(
                name=f"ad_report_{column}",
                landing="insights_ad",
                columns=("ad_id", "date", "_row_id", "account_id") + ACTION_COLUMNS,
                hash_fields=("ad_id", "date", "account_id", "action_type"),
                shape="actions",
                source_column=column,
            )
        )
    return specs


def _campaign_month_feed() -> list[FactSpec]:
    specs = [
        FactSpec(
            name="monthly_campaign_report",
            landing="insights_campaign_month",
            columns=(
                "campaign_id", "date", "_row_id", "account_id", "account_name", "campaign_name",
                "clicks", "impressions", "spend", "reach", "frequency", "run_id", "_loaded_at",
            ),
            hash_fields=("campaign_id", "date", "account_id"),
            account_type="string",
            scope_as_text=True,
            required=("campaign_id", "date"),
        )
    ]
    for column in ("actions", "action_values"):
        specs.append(
            FactSpec(
                name=f"monthly_campaign_report_{column}",
                landing="insights_campaign_month",
                columns=("campaign_id", "date", "_row_id", "account_id") + ACTION_COLUMNS,
                hash_fields=("campaign_id", "date", "account_id", "action_type"),
                shape="actions",
                source_column=column,
                account_type="string",
                scope_as_text=True,
            )
        )
    return specs


def _account_platform_feed(period: str, landing: str, account_type: str) -> list[FactSpec]:
    report = f"{period}_publisher_platform_account_report"
    required = ("account_id", "date", "publisher_platform")
    return [
        FactSpec(
            name=report,
            landing=landing,
            columns=("account_id", "account_name", "date", "_row_id", "_synced") + ACCOUNT_METRICS + ("publisher_platform",),
            hash_fields=("account_id", "date", "publisher_platform"),
            account_type=account_type,
            scope_as_text=True,
            required=required,
        ),
        FactSpec(
            name=f"{report}_actions",
            landing=landing,
            columns=("account_id", "account_name", "date", "_row_id", "_synced", "publisher_platform") + ACTION_COLUMNS,
            hash_fields=("account_id", "date", "publisher_platform", "action_type"),
            shape="actions",
            source_column="actions",
            scope_as_text=True,
            required=required,
        ),
    ]


def _build_facts() -> dict[str, FactSpec]:
    specs: list[FactSpec] = []
    specs += _ad_feed()
    specs += _ad_breakdown_feed("age_report", "insights_breakdown", "age", feed="age")
    specs += _ad_breakdown_feed("device_report", "insights_device", "device_platform")
    specs += _ad_breakdown_feed("dma_report", "insights_breakdown", "dma", synced=False, feed="dma")
    specs += _ad_breakdown_feed("gender_report", "insights_breakdown", "gender", feed="gender")
    specs += _campaign_month_feed()
    specs += _ad_breakdown_feed("platform_report", "insights_breakdown", "publisher_platform", account_type="string", feed="platform")
    specs += _ad_breakdown_feed(
        "region_report",
        "insights_region",
        "region",
        account_type="string",
        json_columns=("actions", "action_values"),
        pair_columns=(("conversions", "conversion_count"), ("conversion_values", "conversion_value")),
    )
    specs += _account_platform_feed("daily", "insights_account_platform", "string")
    specs += _account_platform_feed("monthly", "insights_account_platform_month", "bigint")
    specs += _account_platform_feed("weekly", "insights_account_platform_week", "bigint")
    for breakdown, column in (
        ("age", "age"),
        ("country", "country"),
        ("device", "device_platform"),
        ("gender", "gender"),
        ("impression_device", "impression_device"),
        ("platform", "publisher_platform"),
        ("region", "region"),
    ):
        specs += _ad_breakdown_feed(
            f"monthly_{breakdown}_report", "insights_breakdown_month", column, json_columns=("actions",), feed=breakdown
        )
    return {s.name: s for s in specs}


FACTS: dict[str, FactSpec] = _build_facts()

# Optional creative attributes, in table order; absent ones load as NULL.
CREATIVE_ATTRIBUTES = (
    "account_id", "actor_id", "asset_feed_spec", "authorization_category", "body", "call_to_action_type",
    "degrees_of_freedom_spec", "effective_authorization_category", "effective_instagram_media_id",
    "effective_object_story_id", "enable_direct_install", "image_hash", "image_url", "instagram_permalink_url",
    "link_og_id", "link_url", "name", "object_id", "object_story_id", "object_story_spec", "object_type",
    "status", "thumbnail_id", "thumbnail_url", "title", "use_page_actor_override", "video_id",
)
CREATIVE_BOOLEANS = ("enable_direct_install", "use_page_actor_override")
IMAGE_ATTRIBUTES = (
    "id", "account_id", "created_time", "creatives", "hash", "height", "is_associated_creatives_in_adgroups",
    "name", "original_height", "original_width", "permalink_url", "status", "updated_time", "url", "url_128",
    "width",
)
IMAGE_TYPES = (
    ("height", "bigint"), ("original_height", "bigint"), ("original_width", "bigint"), ("width", "bigint"),
    ("is_associated_creatives_in_adgroups", "boolean"), ("run_id", "bigint"),
)


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


ENTITIES: dict[str, EntitySpec] = {
    s.name: s
    for s in (
        EntitySpec(
            name="account_history",
            landing="account_snapshots",
            key="id",
            columns=_same("id", "account_id", "created_time", "name", "tenant"),
            hash_fields=("id", "account_id", "created_time", "name", "tenant"),
            order="_time_extracted",
            casts=("account_id",),
            required=("id",),
        ),
        EntitySpec(
            name="campaign_history",
            landing="campaign_snapshots",
            key="id",
            columns=_same("id", "name", "account_id", "updated_time", "created_time", "tenant"),
            hash_fields=("id", "name", "account_id", "updated_time", "created_time", "tenant"),
            order="updated_time",
            required=("id",),
        ),
        EntitySpec(
            name="ad_set_history",
            landing="adset_snapshots",
            key="id",
            columns=_same("id", "name", "account_id", "updated_time", "campaign_id", "created_time", "tenant"),
            hash_fields=("id", "name", "account_id", "updated_time", "campaign_id", "created_time", "tenant"),
            order="updated_time",
            casts=("id", "account_id", "campaign_id"),
            required=("id",),
        ),
        EntitySpec(
            name="ad_history",
            landing="ad_snapshots",
            key="id",
            columns=(
                ("id", "id"), ("account_id", "account_id"), ("campaign_id", "campaign_id"),
                ("ad_set_id", "adset_id"), ("creative_id", "creative_id"), ("updated_time", "updated_time"),
                ("created_time", "created_time"), ("name", "name"), ("effective_status", "effective_status"),
                ("tenant", "tenant"),
            ),
            hash_fields=(
                "id", "account_id", "campaign_id", "adset_id", "creative_id", "updated_time", "created_time",
                "name", "effective_status", "tenant",
            ),
            order="updated_time",
            casts=("id", "account_id", "campaign_id", "ad_set_id"),
            json_fields=(("creative_id", "creative", "$.id"),),
            landing_types=(("creative", "string"),),
        ),
        EntitySpec(
            name="creative_history",
            landing="creative_snapshots",
            key="id",
            columns=_same("id", *CREATIVE_ATTRIBUTES, "tenant"),
            hash_fields=("id", *CREATIVE_ATTRIBUTES, "tenant"),
            mode="versioned",
            tracked=("id", *CREATIVE_ATTRIBUTES, "tenant"),
            landing_types=tuple((c, "boolean" if c in CREATIVE_BOOLEANS else "string") for c in CREATIVE_ATTRIBUTES),
        ),
        EntitySpec(
            name="ad_image_history",
            landing="image_snapshots",
            key="id",
            columns=_same(*IMAGE_ATTRIBUTES, "run_id", "tenant"),
            hash_fields=(*IMAGE_ATTRIBUTES, "tenant"),
            mode="versioned",
            tracked=(*IMAGE_ATTRIBUTES, "tenant"),
            landing_types=IMAGE_TYPES,
        ),
        EntitySpec(
            name="custom_conversions_history",
            landing="custom_conversion_snapshots",
            key="id",
            columns=_same("account_id", "id", "name", "creation_time", "last_fired_time", "tenant"),
            hash_fields=("account_id", "id", "name", "creation_time", "last_fired_time"),
            mode="versioned",
            tracked=("account_id", "id", "name", "creation_time", "last_fired_time"),
        ),
    )
}
