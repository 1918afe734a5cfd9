"""Left joins between the four entities, with the raw layer's missing-value rules.

Two modes decide what a missing value is:

* ``"empty"`` (default): raw text is never NULL and an unmatched left join yields ''
  in the right side's text columns, not NULL. '' is then an ordinary key: an orphan
  location row gets click id '' and matches every keyless device or geo row. Every
  match is kept, so repeated rows on either side multiply.
* ``"null"``: raw '' is read as NULL, unmatched columns stay NULL and NULL keys match
  nothing, as standard SQL would have it.

The row-level joins below return one row per joined row. Joins on event id are a
``left_join``, so a hot key on either side can be split. The marts instead use
``click_dimensions``: device and geo rows reduced to one weighted row per click and
attribute combination, so a click's fan-out becomes a multiplication instead of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.plans.workspace import store

EMPTY = "empty"
NULL = "null"
MODES = (EMPTY, NULL)

#: The visits of a click with more pairs of device and geo rows are joined in so many parts.
WIDE_CLICK = 100
CLICK_PARTS = 1000

#: Bits of the filter that ``likely_matches`` sends to every task: a million rows of 64 bits at most.
FILTER_BITS = 1 << 26


def _check_mode(missing: str) -> None:
    if missing not in MODES:
        raise ValueError(f"missing must be one of {MODES}, got {missing!r}")


def with_missing(df: DataFrame, entity: str, missing: str = EMPTY) -> DataFrame:
    """Read a raw table under a missing-value mode: '' for NULL text, or NULL for ''."""
    _check_mode(missing)
    text = set(S.text_columns(entity))
    cols = []
    for c in df.columns:
        if c in text:
            v = F.coalesce(F.col(c), F.lit("")) if missing == EMPTY else F.nullif(F.col(c), F.lit(""))
            cols.append(v.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def filled(c: Column | str, missing: str = EMPTY) -> Column:
    """A right-side text column after a left join: '' when unmatched in empty mode."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit("")) if missing == EMPTY else col


def joinable(df: DataFrame, key: str, missing: str = EMPTY) -> DataFrame:
    """Rows that can match a join key: all of them, except NULL keys in null mode."""
    return df if missing == EMPTY else df.where(F.col(key).isNotNull())


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``, safe when the right side has a hot key.

    Adaptive execution can split a skewed partition of the left side of a left outer
    join but never of the right side: a split right side would emit false unmatched
    rows. This join is therefore written as an inner join, whose skewed partitions can
    be split on either side, plus the left rows whose key is absent from the right's
    distinct keys (one row per key, so no skew). Right columns are NULL for those rows,
    exactly as in a left outer join. The left side is read twice for that, so joins whose
    right side has no hot key use a plain left join.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("_right_key")).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_right_key"], "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.unionByName(unmatched.select(*left.columns, *nulls))


def likely_matches(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` that may have their ``column`` in ``keys``: all that do, and some that don't.

    A join of two large tables shuffles both. Where most rows of one match nothing, this drops
    most of these before the shuffle. Each key sets one bit, chosen by its hash, and rows whose
    bit is not set are dropped where they are read. The rows of one key are kept or dropped together.
    The bits have a fixed size, so with tens of millions of keys more rows without a match stay.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    bits = keys.where(F.col(column).isNotNull()).groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits"))
    found = F.col(column).isNotNull() & (word == F.col("_word")) & (F.getbit("_bits", place) == 1)
    return df.join(F.broadcast(bits), found, "left_semi")


def join_split(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join to an aggregate with one row per key, so that a hot key of ``left`` can be split.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle.
    An aggregate by the join key is dealt out by that key already and would be joined in place.
    Comparing the keys as a struct gives both sides a shuffle for this join.
    """
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.struct(*keys) == F.struct(*(F.col(f"_{k}").alias(k) for k in keys))
    return left.join(other, same, how).drop(*(f"_{k}" for k in keys))


def join_device(browser: DataFrame, device: DataFrame, missing: str = EMPTY) -> DataFrame:
    """Every browser event with the device attributes of its click, one row per match."""
    d = joinable(device, "click_id", missing).select(
        F.col("click_id").alias("_d_click"), "os", "os_name", "device_type", "device_is_mobile")
    j = browser.join(d, browser["click_id"] == d["_d_click"], "left")
    return j.select(
        "event_id", "click_id", "event_timestamp", "event_type",
        filled("os", missing).alias("os"),
        filled("os_name", missing).alias("os_name"),
        filled("device_type", missing).alias("device_type"),
        F.col("device_is_mobile"),
    )


def join_geo(browser: DataFrame, geo: DataFrame, missing: str = EMPTY) -> DataFrame:
    """Every browser event with the place of its click, one row per match."""
    cols = ["geo_country", "geo_region_name", "geo_latitude", "geo_longitude", "ip_address"]
    g = joinable(geo, "click_id", missing).select(F.col("click_id").alias("_g_click"), *cols)
    j = browser.join(g, browser["click_id"] == g["_g_click"], "left")
    return j.select(
        "event_id", "click_id", "event_timestamp", *[filled(c, missing).alias(c) for c in cols])


def join_location(browser: DataFrame, location: DataFrame, missing: str = EMPTY) -> DataFrame:
    """Every browser event with its page and campaign tags; orphan locations drop out.

    ``location_event_id`` is the matched location key: '' (or NULL) when unmatched.
    """
    cols = ["page_url_path", "utm_source", "utm_medium", "utm_campaign"]
    loc = joinable(location, "event_id", missing).select(
        F.col("event_id").alias("location_event_id"), *cols)
    j = left_join(browser, loc, "event_id", "location_event_id")
    return j.select(
        "event_id", "click_id", "event_timestamp",
        filled("location_event_id", missing).alias("location_event_id"),
        *[filled(c, missing).alias(c) for c in cols],
    )


def join_browser(location: DataFrame, browser: DataFrame, missing: str = EMPTY) -> DataFrame:
    """Every location row with the click id and event type of its event; orphans stay."""
    b = joinable(browser, "event_id", missing).select(
        F.col("event_id").alias("_b_event"), "click_id", "event_type")
    j = left_join(location, b, "event_id", "_b_event")
    return j.select(
        "event_id", "page_url_path", "utm_source", "utm_medium", "utm_campaign",
        filled("click_id", missing).alias("click_id"),
        filled("event_type", missing).alias("event_type"),
    )


def device_geo_pairs(device: DataFrame, geo: DataFrame, device_cols, geo_cols,
                     missing: str = EMPTY) -> DataFrame:
    """Per click, every (device row, geo row) pair, with fills for a missing side.

    A full outer join on click id: a click with n device and m geo rows gives n * m
    rows, one with only device rows gives n rows with filled geo columns, and so on.
    Joining events to this once replaces two chained joins on the same key, so the
    event side is shuffled once and a hot click can be split by adaptive execution.
    Meant for cleaned tables, where each side has at most one row per click; over raw
    tables a click's n * m pairs would be formed in one task.
    """
    d = joinable(device, "click_id", missing).select(
        F.col("click_id").alias("_d_click"), *device_cols)
    g = joinable(geo, "click_id", missing).select(F.col("click_id").alias("_g_click"), *geo_cols)
    j = d.join(g, d["_d_click"] == g["_g_click"], "full")
    return j.select(
        F.coalesce("_d_click", "_g_click").alias("_dims_click"),
        *[filled(c, missing).alias(c) if c != "device_is_mobile" else F.col(c) for c in device_cols],
        *[filled(c, missing).alias(c) for c in geo_cols],
    )


def attribute_visits(location: DataFrame, browser: DataFrame, device: DataFrame,
                     geo: DataFrame, missing: str = EMPTY) -> DataFrame:
    """Every page visit attributed to its click, device and place.

    Location left-joins browser on event id; device and geo then join on the click id
    that the first join supplied, so in empty mode an orphan visit (click id '') picks
    up keyless device and geo rows. One row per joined row.

    The raw tables repeat click ids, so one click can own many device and many geo rows, and
    each of its visits becomes a row for every pair of these. Visits are therefore joined to
    counted pairs of attributes (``click_dimensions``), which are written out only at the end.
    A click with very many pairs, such as '', may have few visits and still most of the result,
    which no join can tell from their size. Its visits are dealt out by event id, and every part
    gets the click's pairs.
    """
    visits = join_browser(location, browser, missing)
    attributes = ["device_type", "os_name", "geo_country", "geo_region_name"]
    sides = (device.select("click_id", F.lit(True).alias("on_device"))
             .unionByName(geo.select("click_id", F.lit(False).alias("on_device"))))
    one = F.lit(1)
    pairs = F.greatest(F.count_if("on_device"), one) * F.greatest(F.count_if(~F.col("on_device")), one)
    wide = store(joinable(sides, "click_id", missing).groupBy("click_id").agg(pairs.alias("pairs"))
                 .where(F.col("pairs") > WIDE_CLICK).select("click_id"), "wide_clicks")
    wide = F.broadcast(wide)  # at most one click for 20 device and geo rows; visits stay where they are
    of_wide = lambda df: df.join(wide, "click_id", "left_semi")
    dims = lambda d, g: click_dimensions(d, g, attributes[:2], attributes[2:], missing)
    same = F.col("click_id") == F.col("_dims_click")
    # Another expression of the key gives this join a shuffle of its own, which can be split.
    split = F.concat("click_id", F.lit("")) == F.col("_dims_click")

    parts = (of_wide(visits).withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(CLICK_PARTS)))
             .repartition(CLICK_PARTS // 5, "click_id", "part"))
    copied = dims(of_wide(device), of_wide(geo)).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(CLICK_PARTS - 1))))
    j = (visits.join(wide, "click_id", "left_anti").join(dims(device, geo), split, "left")
         .unionByName(parts.join(copied, same & (F.col("part") == F.col("_part"))).drop("part", "_part")))
    return j.select(
        "event_id", "page_url_path", "utm_source", "utm_medium", "utm_campaign", "click_id",
        *[filled(c, missing).alias(c) for c in attributes],
        F.explode(F.sequence(one, F.coalesce("weight", one))).alias("_copy"),
    ).drop("_copy")


def click_dimensions(device: DataFrame, geo: DataFrame, device_cols, geo_cols,
                     missing: str = EMPTY) -> DataFrame:
    """Weighted device x geo attribute combinations per click.

    Device and geo rows are first counted per (click, attributes), then paired per
    click. ``weight`` is how many joined rows one event of the click becomes for that
    combination: device count times geo count, a missing side counting once. A hot click's
    rows are few here, since they are bounded by its attribute values, not its traffic. Output
    key ``_dims_click``; at most one row per click and distinct attribute pair.
    """
    d = (joinable(device, "click_id", missing)
         .groupBy(F.col("click_id").alias("_d_click"), *device_cols)
         .agg(F.count(F.lit(1)).alias("_n_device")))
    g = (joinable(geo, "click_id", missing)
         .groupBy(F.col("click_id").alias("_g_click"), *geo_cols)
         .agg(F.count(F.lit(1)).alias("_n_geo")))
    j = d.join(g, d["_d_click"] == g["_g_click"], "full")
    return j.select(
        F.coalesce("_d_click", "_g_click").alias("_dims_click"),
        *[filled(c, missing).alias(c) for c in device_cols],
        *[filled(c, missing).alias(c) for c in geo_cols],
        (F.coalesce("_n_device", F.lit(1)) * F.coalesce("_n_geo", F.lit(1))).alias("weight"),
    )


def add_click_dimensions(events: DataFrame, dims: DataFrame, dim_cols,
                         missing: str = EMPTY) -> DataFrame:
    """Left-join per-click rows to ``click_dimensions``; unmatched clicks weigh 1."""
    j = events.join(dims, events["click_id"] == dims["_dims_click"], "left")
    keep = [c for c in events.columns]
    return j.select(
        *keep,
        *[filled(c, missing).alias(c) for c in dim_cols],
        F.coalesce("weight", F.lit(1)).alias("weight"),
    )


# -- Reference SQL (DuckDB) ------------------------------------------------------------
# Plain-join statements over views named like the raw tables; '' for unmatched text.

JOIN_DEVICE_FILL_SQL = """
SELECT b.event_id, b.click_id, b.event_timestamp, b.event_type,
       coalesce(d.os, '') AS os, coalesce(d.os_name, '') AS os_name,
       coalesce(d.device_type, '') AS device_type, d.device_is_mobile
FROM browser_events b LEFT JOIN device_events d ON b.click_id = d.click_id
"""

JOIN_GEO_FILL_SQL = """
SELECT b.event_id, b.click_id, b.event_timestamp,
       coalesce(g.geo_country, '') AS geo_country, coalesce(g.geo_region_name, '') AS geo_region_name,
       coalesce(g.geo_latitude, '') AS geo_latitude, coalesce(g.geo_longitude, '') AS geo_longitude,
       coalesce(g.ip_address, '') AS ip_address
FROM browser_events b LEFT JOIN geo_events g ON b.click_id = g.click_id
"""

JOIN_LOCATION_FILL_SQL = """
SELECT b.event_id, b.click_id, b.event_timestamp,
       coalesce(l.event_id, '') AS location_event_id,
       coalesce(l.page_url_path, '') AS page_url_path, coalesce(l.utm_source, '') AS utm_source,
       coalesce(l.utm_medium, '') AS utm_medium, coalesce(l.utm_campaign, '') AS utm_campaign
FROM browser_events b LEFT JOIN location_events l ON b.event_id = l.event_id
"""

JOIN_BROWSER_FILL_SQL = """
SELECT l.event_id, l.page_url_path, l.utm_source, l.utm_medium, l.utm_campaign,
       coalesce(b.click_id, '') AS click_id, coalesce(b.event_type, '') AS event_type
FROM location_events l LEFT JOIN browser_events b ON l.event_id = b.event_id
"""

ATTRIBUTE_VISITS_SQL = """
SELECT l.event_id, l.page_url_path, l.utm_source, l.utm_medium, l.utm_campaign,
       coalesce(b.click_id, '') AS click_id,
       coalesce(d.device_type, '') AS device_type, coalesce(d.os_name, '') AS os_name,
       coalesce(g.geo_country, '') AS geo_country, coalesce(g.geo_region_name, '') AS geo_region_name
FROM location_events l
LEFT JOIN browser_events b ON l.event_id = b.event_id
LEFT JOIN device_events d ON coalesce(b.click_id, '') = d.click_id
LEFT JOIN geo_events g ON coalesce(b.click_id, '') = g.click_id
"""
