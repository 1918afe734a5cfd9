"""Cleaning, normalisation, enrichment and denormalisation of raw events.

Cleaning keeps one row per key: the latest load, ties broken by the smallest other
columns in table order. It is an aggregation (``min`` of an ordering struct), not a
window, so map-side partial aggregation collapses a hot key before the shuffle
instead of sorting all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions.columns import (
    date_or_null, event_time_utc, plain_decimal, tag_normal_form,
)
from clickflow.operators.joins import device_geo_pairs, filled
from clickflow.sources.tables import Raw

_LATEST_FIRST = "_latest_first"


def latest_row(entity: str, among: Column | None = None) -> Column:
    """Aggregate of rows with one key: the row that ``clean_events`` keeps, as a struct.

    With ``among``, only rows for which it is true count, and the result may be NULL.
    """
    others = [f.name for f in S.raw_schema(entity).fields if f.name not in (S.KEYS[entity], S.LOADED_AT)]
    # Negated load time: the smallest struct is the latest load, then smallest columns.
    newest = F.coalesce(-F.unix_micros(S.LOADED_AT), F.lit(2**63 - 1))
    row = F.struct(newest.alias(_LATEST_FIRST), *others, S.LOADED_AT)
    return F.min(row if among is None else F.when(among, row))


def clean_events(df: DataFrame, entity: str) -> DataFrame:
    """Drop rows with an empty key, then keep one row per key.

    The kept row has the latest ``_loaded_at``; among rows sharing it, the smallest by
    the other columns compared one after another in table order (binary text order,
    NULL before false before true). Exact repeats and re-sent copies collapse into one.
    Keys compare as exact text. Columns come out unchanged, in table order.
    """
    key = S.KEYS[entity]
    columns = [f.name for f in S.raw_schema(entity).fields]
    kept = (df.where(F.col(key).isNotNull() & (F.col(key) != ""))
            .groupBy(key).agg(latest_row(entity).alias("_best")))
    return kept.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in columns])


def clean_raw(raw: Raw) -> Raw:
    return raw.map(clean_events)


def normalize_browser(df: DataFrame) -> DataFrame:
    """Add ``event_time`` (UTC instant, NULL unless exact) and ``event_date``."""
    ts = F.col("event_timestamp")
    return df.withColumn("event_time", event_time_utc(ts)).withColumn("event_date", date_or_null(ts))


UTM_TAGS = ("utm_medium", "utm_source", "utm_content", "utm_campaign")


def normalize_location(df: DataFrame, tags=UTM_TAGS) -> DataFrame:
    """Trim outer spaces from the UTM tags and lower-case them; other columns unchanged."""
    return df.select(*[tag_normal_form(F.col(c)).alias(c) if c in tags else F.col(c)
                       for c in df.columns])


def normalize_geo(df: DataFrame) -> DataFrame:
    """Add numeric ``latitude`` and ``longitude``; text that is not a plain decimal is NULL."""
    return (df.withColumn("latitude", plain_decimal(F.col("geo_latitude")))
              .withColumn("longitude", plain_decimal(F.col("geo_longitude"))))


def lookup_enrich(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left-join a lookup on exact key text; unmatched lookup columns stay NULL.

    Spark broadcasts the lookup if its size in bytes allows.
    """
    right = lookup.withColumnRenamed(right_on, "_lookup_key")
    out = df.join(right, df[left_on] == right["_lookup_key"], "left")
    return out.drop("_lookup_key")


def enrich_geo_countries(geo: DataFrame, countries: DataFrame) -> DataFrame:
    """Country name and continent for every geo row (NULL when the code is unknown)."""
    return lookup_enrich(
        geo.select("click_id", "geo_country", "geo_region_name", "ip_address"),
        countries.select("country_code", "country_name", "continent_name"),
        "geo_country", "country_code",
    ).select("click_id", "geo_country", "geo_region_name", "ip_address",
             "country_name", "continent_name")


WIDE_COLUMNS = (
    "event_id", "event_timestamp", "event_type", "click_id", "browser_name",
    "page_url_path", "utm_source", "utm_medium", "utm_campaign",
    "device_type", "os_name", "device_is_mobile", "geo_country", "geo_region_name",
)


def wide_events(raw: Raw, cleaned: bool = False) -> DataFrame:
    """One row per distinct non-empty browser event with its page, device and place.

    Each input is cleaned first (unless ``cleaned``), so every join is one-to-one:
    browser left-joins location on event id, and a per-click device x geo row on click
    id. Unmatched text is ''; ``device_is_mobile`` is NULL when unmatched.
    """
    r = raw if cleaned else clean_raw(raw)
    b = r.browser.select("event_id", "event_timestamp", "event_type", "click_id", "browser_name")
    loc = r.location.select(
        F.col("event_id").alias("_l_event"), "page_url_path", "utm_source", "utm_medium",
        "utm_campaign")
    bl = b.join(loc, b["event_id"] == loc["_l_event"], "left")
    dims = device_geo_pairs(r.device, r.geo, ["device_type", "os_name", "device_is_mobile"],
                            ["geo_country", "geo_region_name"])
    j = bl.join(dims, bl["click_id"] == dims["_dims_click"], "left")
    text_from_others = {"page_url_path", "utm_source", "utm_medium", "utm_campaign",
                        "device_type", "os_name", "geo_country", "geo_region_name"}
    return j.select(*[filled(c).alias(c) if c in text_from_others else F.col(c)
                      for c in WIDE_COLUMNS])


# -- Reference SQL (DuckDB) ------------------------------------------------------------
# Cleaning as a window: the latest load first, then the other columns in table order,
# NULL first (so NULL < false < true), text in binary order.

def _clean_sql(entity: str) -> str:
    key = S.KEYS[entity]
    columns = [f.name for f in S.raw_schema(entity).fields]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns if c not in (key, S.LOADED_AT))
    cols = ", ".join(columns)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {S.LOADED_AT} DESC, {order}) AS rn FROM {entity} "
            f"WHERE {key} <> '') WHERE rn = 1")


CLEAN_BROWSER_EVENTS_SQL = _clean_sql(S.BROWSER)
CLEAN_LOCATION_EVENTS_SQL = _clean_sql(S.LOCATION)
CLEAN_DEVICE_EVENTS_SQL = _clean_sql(S.DEVICE)
CLEAN_GEO_EVENTS_SQL = _clean_sql(S.GEO)

# A prelude that shadows the raw tables with their cleaned versions.
CLEANED_PRELUDE_SQL = (
    "WITH cb AS (" + CLEAN_BROWSER_EVENTS_SQL + "), cl AS (" + CLEAN_LOCATION_EVENTS_SQL
    + "), cd AS (" + CLEAN_DEVICE_EVENTS_SQL + "), cg AS (" + CLEAN_GEO_EVENTS_SQL + ")\n"
)

WIDE_EVENTS_SQL = CLEANED_PRELUDE_SQL + """
SELECT b.event_id, b.event_timestamp, b.event_type, b.click_id, b.browser_name,
       coalesce(l.page_url_path, '') AS page_url_path, coalesce(l.utm_source, '') AS utm_source,
       coalesce(l.utm_medium, '') AS utm_medium, coalesce(l.utm_campaign, '') AS utm_campaign,
       coalesce(d.device_type, '') AS device_type, coalesce(d.os_name, '') AS os_name,
       d.device_is_mobile,
       coalesce(g.geo_country, '') AS geo_country, coalesce(g.geo_region_name, '') AS geo_region_name
FROM cb b
LEFT JOIN cl l ON b.event_id = l.event_id
LEFT JOIN cd d ON b.click_id = d.click_id
LEFT JOIN cg g ON b.click_id = g.click_id
"""

NORMALIZE_LOCATION_EVENTS_SQL = """
SELECT event_id, page_url, page_url_path, referer_url, referer_medium,
       lower(trim(utm_medium, ' ')) AS utm_medium, lower(trim(utm_source, ' ')) AS utm_source,
       lower(trim(utm_content, ' ')) AS utm_content, lower(trim(utm_campaign, ' ')) AS utm_campaign,
       _loaded_at
FROM location_events
"""

NORMALIZE_GEO_EVENTS_SQL = """
SELECT *,
       CASE WHEN regexp_full_match(geo_latitude, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(geo_latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(geo_longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(geo_longitude AS DOUBLE) END AS longitude
FROM geo_events
"""

ENRICH_GEO_COUNTRIES_SQL = """
SELECT g.click_id, g.geo_country, g.geo_region_name, g.ip_address, c.country_name, c.continent_name
FROM geo_events g LEFT JOIN countries c ON g.geo_country = c.country_code
"""
