"""Entity specs of the advertising lake: advertiser -> campaign -> ad ->
impression -> click -> conversion.

Raw columns are listed in landed order; they decide the survivor tie-break.
Ids are 64-bit. Silver schemas are fixed: a field that appears later in the
landing files (``device``) reaches bronze but not silver.
"""

from __future__ import annotations

from adlake.operators.cleaning import EntitySpec

ADVERTISERS = EntitySpec(
    name="advertisers",
    raw_columns=(("id", "bigint"), ("advertiser_name", "string"), ("country", "string"),
                 ("industry", "string"), ("website", "string")),
    silver_columns=(("id", "bigint"), ("advertiser_name", "string"), ("country", "string"),
                    ("industry", "string"), ("website", "string")),
    drop_nulls=("id",),
    fill_unknown=("advertiser_name", "country", "industry"),
    trim=("advertiser_name", "country", "industry", "website"),
    upper=("country",),
)

CAMPAIGNS = EntitySpec(
    name="campaigns",
    raw_columns=(("id", "bigint"), ("advertiser_id", "bigint"), ("campaign_name", "string"),
                 ("channel", "string"), ("daily_budget_usd", "double"), ("objective", "string")),
    silver_columns=(("id", "bigint"), ("advertiser_id", "bigint"), ("campaign_name", "string"),
                    ("channel", "string"), ("daily_budget_usd", "double"), ("objective", "string")),
    drop_nulls=("id", "advertiser_id"),
    fill_unknown=("campaign_name", "channel", "objective"),
    fill_zero=("daily_budget_usd",),
    trim=("campaign_name", "channel", "objective"),
)

ADS = EntitySpec(
    name="ads",
    raw_columns=(("id", "bigint"), ("campaign_id", "bigint"), ("creative_url", "string"), ("format", "string")),
    silver_columns=(("id", "bigint"), ("campaign_id", "bigint"), ("creative_url", "string"), ("format", "string")),
    drop_nulls=("id", "campaign_id"),
    fill_unknown=("creative_url", "format"),
    trim=("creative_url", "format"),
)

IMPRESSIONS = EntitySpec(
    name="impressions",
    raw_columns=(("id", "bigint"), ("ad_id", "bigint"), ("cost_usd", "double"), ("country", "string"),
                 ("timestamp", "string"), ("device", "string")),
    silver_columns=(("id", "bigint"), ("ad_id", "bigint"), ("cost_usd", "double"), ("country", "string"),
                    ("timestamp", "timestamp")),
    drop_nulls=("id", "ad_id"),
    fill_unknown=("country",),
    fill_zero=("cost_usd",),
    trim=("country",),
    upper=("country",),
    event_time=("timestamp",),
)

CLICKS = EntitySpec(
    name="clicks",
    raw_columns=(("id", "bigint"), ("impression_id", "bigint"), ("cost_usd", "double"), ("timestamp", "string")),
    silver_columns=(("id", "bigint"), ("impression_id", "bigint"), ("cost_usd", "double"), ("timestamp", "timestamp")),
    event_time=("timestamp",),
)

CONVERSIONS = EntitySpec(
    name="conversions",
    raw_columns=(("id", "bigint"), ("click_id", "bigint"), ("value_usd", "double"), ("timestamp", "string")),
    silver_columns=(("click_id", "bigint"), ("value_usd", "double"), ("id", "bigint"), ("timestamp", "timestamp")),
    event_time=("timestamp",),
)

ENTITIES: dict[str, EntitySpec] = {s.name: s for s in (ADVERTISERS, CAMPAIGNS, ADS, IMPRESSIONS, CLICKS, CONVERSIONS)}
ENTITY_ORDER = ("advertisers", "campaigns", "ads", "impressions", "clicks", "conversions")
EVENT_ENTITIES = ("impressions", "clicks", "conversions")

# The viewer feed: who saw an impression. It has a key of its own and is no link of the chain above.
EXPOSURES = EntitySpec(
    name="exposures",
    raw_columns=(("impression_id", "bigint"), ("viewer_id", "bigint"), ("id_type", "string")),
    silver_columns=(("impression_id", "bigint"), ("viewer_id", "bigint"), ("id_type", "string")),
    keys=("impression_id",),
    drop_nulls=("impression_id", "viewer_id"),
    fill_unknown=("id_type",),
    trim=("id_type",),
    upper=("id_type",),
)
