"""Schemas, keys and the file-to-topic map of the clickstream event flow.

Four entities arrive as JSON-lines files, one file name per entity, and land in four
raw tables of the same name. Every raw text column is non-null text; a field that was
absent in a message is stored as ''. Each raw table ends in ``_loaded_at``, the
whole-second load time, and is partitioned on disk by ``load_month`` (yyyymm of
``_loaded_at`` in UTC).
"""

from __future__ import annotations

from pyspark.sql import types as T

BROWSER = "browser_events"
LOCATION = "location_events"
DEVICE = "device_events"
GEO = "geo_events"
ENTITIES = (BROWSER, LOCATION, DEVICE, GEO)

# Payload fields of each entity, in the column order of its raw table.
PAYLOAD_FIELDS = {
    BROWSER: (
        "event_id", "event_timestamp", "event_type", "click_id",
        "browser_name", "browser_user_agent", "browser_language",
    ),
    LOCATION: (
        "event_id", "page_url", "page_url_path", "referer_url", "referer_medium",
        "utm_medium", "utm_source", "utm_content", "utm_campaign",
    ),
    DEVICE: (
        "click_id", "os", "os_name", "os_timezone", "device_type",
        "device_is_mobile", "user_custom_id", "user_domain_id",
    ),
    GEO: (
        "click_id", "geo_latitude", "geo_longitude", "geo_country",
        "geo_timezone", "geo_region_name", "ip_address",
    ),
}

# The only non-text payload column of the raw layer.
BOOLEAN_FIELDS = {"device_is_mobile"}

# Join key of each entity. Keys are not unique: rows are appended, never updated.
KEYS = {BROWSER: "event_id", LOCATION: "event_id", DEVICE: "click_id", GEO: "click_id"}

# Delivered file name -> topic; the topic and the raw table share the entity name.
TOPIC_FILES = {
    "browser_events.jsonl": BROWSER,
    "location_events.jsonl": LOCATION,
    "device_events.jsonl": DEVICE,
    "geo_events.jsonl": GEO,
}

LOADED_AT = "_loaded_at"
UPDATED_AT = "_updated_at"
LOAD_MONTH = "load_month"


def _field_type(name: str) -> T.DataType:
    return T.BooleanType() if name in BOOLEAN_FIELDS else T.StringType()


def payload_schema(entity: str) -> T.StructType:
    """Decoded message schema of an entity (no load time)."""
    return T.StructType([T.StructField(f, _field_type(f), True) for f in PAYLOAD_FIELDS[entity]])


def raw_schema(entity: str) -> T.StructType:
    """Schema of a raw table as stored: payload, then ``_loaded_at``."""
    return T.StructType(
        list(payload_schema(entity).fields) + [T.StructField(LOADED_AT, T.TimestampType(), True)]
    )


def text_columns(entity: str) -> list[str]:
    return [f for f in PAYLOAD_FIELDS[entity] if f not in BOOLEAN_FIELDS]


# Messages on a topic: keyless UTF-8 JSON values with the time they were published.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

# Delivered lines, as read from JSON-lines files.
LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("continent_name", T.StringType(), True),
])

# Column order of the three marts, as declared for dashboards.
MART_COLUMNS = {
    "user_activity": (
        "user_id", "device_type", "os_name", "geo_country", "geo_region_name",
        "total_events", "unique_pages", "first_event_time", "last_event_time",
        "session_count", "conversion_flag", UPDATED_AT,
    ),
    "traffic_source_metrics": (
        "utm_source", "utm_campaign", "utm_medium", "device_type", "geo_country",
        "visits", "unique_users", "conversions", "conversion_rate", UPDATED_AT,
    ),
    "funnel_analysis": ("funnel_step", "visits", "unique_users", "step_order", UPDATED_AT),
}
MARTS = tuple(MART_COLUMNS)

# Sort keys of the stored marts (file layout only; queries never depend on order).
MART_SORT_KEYS = {
    "user_activity": ("user_id",),
    "traffic_source_metrics": ("utm_source", "utm_campaign", "utm_medium"),
    "funnel_analysis": ("step_order",),
}
