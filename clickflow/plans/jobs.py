"""Runnable jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw event
tables (``browser_events.parquet`` ...), the delivered lines (``event_lines.parquet``)
and the country lookup (``countries.parquet``), and returns a DataFrame. Jobs that
write (raw layers, marts, quarantine, topics, checkpoints) do so in a new run folder
under the cluster's shared folder (see ``workspace``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import schemas as S
from clickflow.functions.columns import BAD_DATE
from clickflow.operators import ingest as I
from clickflow.operators.alarms import hourly_clicks, traffic_alarms
from clickflow.operators.audiences import audience_overlap, campaign_audiences
from clickflow.operators.arrivals import late_arrivals as _late_arrivals
from clickflow.operators.credit import attribute_purchases as _attribute_purchases
from clickflow.operators import joins as J
from clickflow.operators import marts as M
from clickflow.operators import prepare as P
from clickflow.operators import page_paths as PP
from clickflow.operators import spelling as SP
from clickflow.operators import touches as TO
from clickflow.operators import visitors as V
from clickflow.operators.daily import campaign_daily as _campaign_daily
from clickflow.operators.daily import daily_activity as _daily, daily_activity_by_continent as _by_continent
from clickflow.plans import layers as L
from clickflow.plans import refresh as R
from clickflow.plans.changes import GROUPS, update_marts
from clickflow.plans.ledger import load_deliveries
from clickflow.plans.workspace import new_run_dir, now_seconds, run_id, store
from clickflow.sources.tables import Raw, read_countries, read_deliveries, read_lines, read_raw, read_raw_tables
from clickflow.sources.transports import DirectoryTransport, transport_from_conf
from clickflow.streaming import hourly_counts as H
from clickflow.streaming import raw_stream as ST
from clickflow.streaming import wide_stream as W


log = logging.getLogger(__name__)


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _log_totals(job: str, totals: dict) -> None:
    log.info("%s: %d lines sent, %d errors", job, totals["sent"], totals["errors"])


def _warehouse(spark: SparkSession, job: str) -> L.Warehouse:
    return L.Warehouse(new_run_dir(spark, job))


# -- Delivered lines -------------------------------------------------------------------

def validate_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every delivered line: accepted, malformed or not_object."""
    return I.validate_lines(read_lines(spark, tables_dir)).select(
        "file_path", "line_number", "status")


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every delivered line's file (NULL for unmapped files)."""
    return I.route_topics(read_lines(spark, tables_dir)).select(
        "file_path", "line_number", "topic")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of rejected lines, written and read back."""
    path = _warehouse(spark, "rejected_lines").quarantine("lines")
    I.rejected_lines(read_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("file_path", "line", "reason")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and error counts per delivered file of the four entities, stored as a report.

    The run's totals are logged from the stored report.
    """
    path = _warehouse(spark, "ingest_counts").root + "/reports/ingest_counts"
    I.ingest_counts(read_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    counts = spark.read.parquet(path).select("file_path", "topic", "sent", "errors")
    _log_totals("ingest_counts", I.ingest_totals(counts))
    return counts


def profile_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the delivered lines of each entity carry, lack or add."""
    return I.profile_fields(read_lines(spark, tables_dir))


def _decode(entity: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return I.decode_lines(read_lines(spark, tables_dir), entity)
    job.__name__ = f"decode_{entity}"
    job.__doc__ = f"Accepted lines of {entity}.jsonl files decoded into raw {entity} columns."
    return job


decode_browser_events = _decode(S.BROWSER)
decode_location_events = _decode(S.LOCATION)
decode_device_events = _decode(S.DEVICE)
decode_geo_events = _decode(S.GEO)


def _publish_checked(spark: SparkSession, lines: DataFrame, wh: L.Warehouse) -> DataFrame:
    """Classify delivered lines once, then quarantine and publish them; the stored lines."""
    checked = store(I.mapped_lines(lines), "checked_lines")
    I.rejected_lines(checked).write.mode("errorifexists").parquet(wh.quarantine("send"))
    DirectoryTransport(wh.topics()).publish(I.accepted_messages(checked))
    return checked


def send_files_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and publish delivered lines; return the messages the topics then hold.

    Rejected lines go to quarantine, accepted lines are published to their entity's topic,
    and sent and error totals are logged. An entity without a file has an empty topic.
    """
    wh = _warehouse(spark, "send_files_to_topics")
    checked = _publish_checked(spark, read_lines(spark, tables_dir), wh)
    _log_totals("send_files_to_topics", I.ingest_totals(I.ingest_counts(checked)))
    return DirectoryTransport(wh.topics()).read(spark, S.ENTITIES).select("topic", "value")


def publish_each_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every delivered folder; how each of its four entity files ended.

    A folder that lacks an entity's file has status 'missing' for it; the others are sent.
    """
    folder = F.regexp_extract("file_path", r"(?s)^(.*)/[^/]*$", 1).alias("delivery")
    lines = read_lines(spark, tables_dir)
    checked = _publish_checked(spark, lines, _warehouse(spark, "publish_each_delivery"))
    counts = I.ingest_counts(checked).select(folder, "topic", "sent", "errors")
    expected = lines.select(folder).distinct().withColumn(
        "topic", F.explode(F.array(*map(F.lit, S.ENTITIES))))
    return expected.join(counts, ["delivery", "topic"], "left").select(
        "delivery", "topic",
        F.when(F.col("sent").isNull(), F.lit("missing")).otherwise(F.lit("sent")).alias("status"),
        "sent", "errors")


def publish_broker_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish accepted lines to the four topics; messages published per topic.

    The broker is taken from ``clickflow.kafka.bootstrap.servers`` (all-replica acks,
    three retries, one request in flight); without it the topics are folders.
    """
    wh = _warehouse(spark, "publish_broker_topics")
    messages = I.accepted_messages(read_lines(spark, tables_dir))
    transport_from_conf(spark, wh.topics()).publish(messages)
    return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row of the four tables as a JSON topic message."""
    return _union([I.encode_messages(read_raw(spark, tables_dir, e), e) for e in S.ENTITIES])


# -- Raw layer -------------------------------------------------------------------------

def load_files_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest of delivered lines into the raw tables; rows and keys per entity."""
    counts, _ = R.load_lines_to_raw(spark, read_lines(spark, tables_dir),
                                    _warehouse(spark, "load_files_to_raw"))
    return counts


def ingest_deliveries_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered file exactly once; what became of each, from the ledger."""
    ledger = load_deliveries(spark, read_deliveries(spark, tables_dir), read_lines(spark, tables_dir),
                             _warehouse(spark, "ingest_deliveries_once"))
    return ledger.select("file_path", "entity", "status", "rows_loaded")


def append_raw_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the raw tables to an empty raw layer; rows per entity and load month."""
    wh = _warehouse(spark, "append_raw_monthly")
    for e in S.ENTITIES:
        L.append_raw(read_raw(spark, tables_dir, e), e, wh)
    return _union([
        L.scan_raw(spark, e, wh).groupBy(S.LOAD_MONTH).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(e).alias("entity"), S.LOAD_MONTH, "row_count")
        for e in S.ENTITIES])


def raw_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys, empty keys and load-time range of each raw table."""
    frames = []
    for e in S.ENTITIES:
        key = F.col(S.KEYS[e])
        frames.append(read_raw(spark, tables_dir, e).agg(
            F.lit(e).alias("entity"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.count_if(key == "").cast("long").alias("empty_keys"),
            F.min(S.LOADED_AT).alias("first_loaded_at"),
            F.max(S.LOADED_AT).alias("last_loaded_at"),
        ))
    return _union(frames)


def _publish_topics(spark: SparkSession, tables_dir: str, wh: L.Warehouse) -> DirectoryTransport:
    transport = DirectoryTransport(wh.topics())
    transport.publish(I.accepted_messages(read_lines(spark, tables_dir)))
    return transport


def replay_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild raw tables under a new root from every stored topic message."""
    topics_wh = _warehouse(spark, "replay_topic")
    transport = _publish_topics(spark, tables_dir, topics_wh)
    replayed = ST.replay_topic(spark, transport, S.ENTITIES, L.Warehouse(topics_wh.root + "/replay"))
    return _union([
        replayed.get(e).agg(F.lit(e).alias("topic"), F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(S.KEYS[e]).alias("distinct_keys"))
        for e in S.ENTITIES]).where(F.col("row_count") > 0)


def _stream_job(entity: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        wh = _warehouse(spark, f"stream_{entity}")
        transport = _publish_topics(spark, tables_dir, wh)
        query = ST.stream_to_raw(spark, entity, transport, wh)
        query.awaitTermination()
        schema = S.raw_schema(entity).add(S.LOAD_MONTH, T.IntegerType())
        return spark.read.schema(schema).parquet(wh.raw(entity, "stream"))
    job.__name__ = f"stream_{entity}_to_raw"
    job.__doc__ = f"Stream the {entity} topic into its raw table; the table read back."
    return job


stream_browser_to_raw = _stream_job(S.BROWSER)
stream_location_to_raw = _stream_job(S.LOCATION)
stream_device_to_raw = _stream_job(S.DEVICE)
stream_geo_to_raw = _stream_job(S.GEO)


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest counts kept by a streaming query over the delivered lines."""
    wh = _warehouse(spark, "stream_ingest_counts")
    lines = (spark.readStream.schema(S.LINES_SCHEMA)
             .parquet(f"{tables_dir}/event_lines.parque[t]"))  # a stream reads folders or patterns
    out = wh.root + "/counts"
    ST.stream_ingest_counts(lines, out, wh.checkpoint("ingest_counts")).awaitTermination()
    return ST.latest_counts(spark, out).select("file_path", "topic", "sent", "errors")


def stream_hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per hour and type, counted by a streaming query over the browser events."""
    wh = _warehouse(spark, "stream_hourly_events")
    events = (spark.readStream.schema(S.raw_schema(S.BROWSER))
              .parquet(f"{tables_dir}/{S.BROWSER}.parque[t]"))  # a stream reads folders or patterns
    out = wh.root + "/counts"
    H.stream_hourly_events(events, out, wh.checkpoint("hourly_events")).awaitTermination()
    return H.hourly_events(spark, out)


def stream_wide_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched browser events, kept up to date by streams of the four raw tables."""
    wh = _warehouse(spark, "stream_wide_events")
    streams = Raw(*(spark.readStream.schema(S.raw_schema(e)).parquet(f"{tables_dir}/{e}.parque[t]")
                    for e in S.ENTITIES))
    out = wh.root + "/wide"
    for query in W.stream_wide_events(streams, out, wh.checkpoint("wide_events")):
        query.awaitTermination()
    return W.wide_events_now(spark, out)


# -- Joins, cleaning and normalisation -------------------------------------------------

def join_device_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser events with device attributes by click id, '' when unmatched."""
    return J.join_device(read_raw(spark, tables_dir, S.BROWSER), read_raw(spark, tables_dir, S.DEVICE))


def join_geo_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser events with place attributes by click id, '' when unmatched."""
    return J.join_geo(read_raw(spark, tables_dir, S.BROWSER), read_raw(spark, tables_dir, S.GEO))


def join_location_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser events with page and campaign tags by event id, '' when unmatched."""
    return J.join_location(read_raw(spark, tables_dir, S.BROWSER),
                           read_raw(spark, tables_dir, S.LOCATION))


def join_browser_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rows with click id and event type by event id, '' for orphans."""
    return J.join_browser(read_raw(spark, tables_dir, S.LOCATION),
                          read_raw(spark, tables_dir, S.BROWSER))


def attribute_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page visits attributed to click, device and place with '' join semantics."""
    r = read_raw_tables(spark, tables_dir)
    return J.attribute_visits(r.location, r.browser, r.device, r.geo)


def _clean(entity: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return P.clean_events(read_raw(spark, tables_dir, entity), entity)
    job.__name__ = f"clean_{entity}"
    job.__doc__ = f"{entity} without empty keys, one latest row per key."
    return job


clean_browser_events = _clean(S.BROWSER)
clean_location_events = _clean(S.LOCATION)
clean_device_events = _clean(S.DEVICE)
clean_geo_events = _clean(S.GEO)


def normalize_browser_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser events with a typed UTC event time and event date."""
    return P.normalize_browser(read_raw(spark, tables_dir, S.BROWSER))


def normalize_location_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location events with trimmed, lower-cased UTM tags."""
    return P.normalize_location(read_raw(spark, tables_dir, S.LOCATION))


def normalize_geo_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo events with numeric latitude and longitude."""
    return P.normalize_geo(read_raw(spark, tables_dir, S.GEO))


def enrich_geo_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo rows with country name and continent from the lookup."""
    return P.enrich_geo_countries(read_raw(spark, tables_dir, S.GEO),
                                  read_countries(spark, tables_dir))


def wide_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per browser event with page, device and place attributes."""
    return P.wide_events(read_raw_tables(spark, tables_dir))


# -- Marts -----------------------------------------------------------------------------

def _stored_mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh = _warehouse(spark, name)
    L.create_databases(spark, wh)
    clock = now_seconds()
    df = R.MART_BUILDERS[name](read_raw_tables(spark, tables_dir), J.EMPTY, clock)
    path = L.publish_mart(df, name, wh, run_id(clock))
    L.switch_view(spark, name, path)
    return spark.read.parquet(path)


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user activity mart, built, stored and read back."""
    return _stored_mart(spark, tables_dir, "user_activity")


def traffic_source_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic source mart, built, stored and read back."""
    return _stored_mart(spark, tables_dir, "traffic_source_metrics")


def funnel_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel mart, built, stored and read back."""
    return _stored_mart(spark, tables_dir, "funnel_analysis")


def user_activity_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User activity with standard NULL semantics."""
    return M.user_activity(read_raw_tables(spark, tables_dir), J.NULL, now_seconds())


def traffic_source_metrics_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic source metrics with standard NULL semantics."""
    return M.traffic_source_metrics(read_raw_tables(spark, tables_dir), J.NULL, now_seconds())


def funnel_analysis_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel with standard NULL semantics."""
    return M.funnel_analysis(read_raw_tables(spark, tables_dir), J.NULL, now_seconds())


def _cleaned(spark: SparkSession, tables_dir: str) -> Raw:
    return P.clean_raw(read_raw_tables(spark, tables_dir))


def user_activity_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User activity over cleaned inputs."""
    return M.user_activity(_cleaned(spark, tables_dir), with_updated_at=False)


def funnel_analysis_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel over cleaned inputs."""
    return M.funnel_analysis(_cleaned(spark, tables_dir), with_updated_at=False)


def _clean_normalized(spark: SparkSession, tables_dir: str) -> Raw:
    r = _cleaned(spark, tables_dir)
    return Raw(r.browser, P.normalize_location(r.location), r.device, r.geo)


def traffic_source_metrics_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic source metrics over cleaned inputs with normalised UTM tags."""
    return M.traffic_source_metrics(_clean_normalized(spark, tables_dir), with_updated_at=False)


def traffic_source_metrics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic source metrics with sketched distinct users."""
    return M.traffic_source_metrics(read_raw_tables(spark, tables_dir), with_updated_at=False,
                                    approx_users=True)


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and replace the three marts; their stored row counts."""
    return R.refresh_marts(spark, read_raw_tables(spark, tables_dir),
                           _warehouse(spark, "refresh_marts"))


def mart_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a refresh: the views in the analytics namespace, with rows and columns."""
    R.refresh_marts(spark, read_raw_tables(spark, tables_dir), _warehouse(spark, "mart_views"))
    return L.mart_views(spark)


def ingest_then_refresh_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest delivered lines, rebuild all marts over old and new rows; the new funnel.

    A delivered event without a valid date fails user activity, which then keeps its
    previous version; that is logged. Any other failure is raised.
    """
    try:
        R.ingest_then_refresh(spark, read_lines(spark, tables_dir), read_raw_tables(spark, tables_dir),
                              _warehouse(spark, "ingest_then_refresh"))
    except R.MartBuildError as err:
        if set(err.failures) != {"user_activity"} or BAD_DATE not in str(err):
            raise
        log.warning("user_activity keeps its previous version: %s", err)
    return spark.table(f"{L.ANALYTICS_DB}.funnel_analysis")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load month: browser rows, undated rows, rows loaded days late, largest lag."""
    return _late_arrivals(read_raw(spark, tables_dir, S.BROWSER))


# -- Visitors over time ----------------------------------------------------------------

def sessions_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of every click, split where it was inactive for over 30 minutes."""
    return V.sessions_by_gap(read_raw(spark, tables_dir, S.BROWSER))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the clicks first seen in a week, how many were active in each later week."""
    return V.weekly_retention(read_raw(spark, tables_dir, S.BROWSER))


def ordered_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry day: clicks that viewed a page, then filled the cart, then purchased."""
    return V.ordered_funnel_daily(read_raw(spark, tables_dir, S.BROWSER))


def resolve_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor behind every click, by shared account and cookie ids."""
    return V.resolve_visitors(read_raw(spark, tables_dir, S.DEVICE))


def attribute_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the campaign tags that its visitor last came through."""
    r = _cleaned(spark, tables_dir)
    return _attribute_purchases(r.browser, r.location, r.device)


def credit_all_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases shared among all traffic sources on the way to them."""
    r = read_raw_tables(spark, tables_dir)
    return TO.credit_all_touches(r.browser, r.location, r.device)


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page sequences that many sessions share."""
    return PP.frequent_page_paths(read_raw(spark, tables_dir, S.BROWSER), read_raw(spark, tables_dir, S.LOCATION))


def hourly_traffic_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per country and hour against their usual level, with alarms."""
    return traffic_alarms(hourly_clicks(read_raw(spark, tables_dir, S.BROWSER), read_raw(spark, tables_dir, S.GEO)))


def tag_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event type and campaign tag with the spelling that most rows use."""
    counts = SP.value_counts(read_raw(spark, tables_dir, S.BROWSER), ["event_type"]).unionByName(
        SP.value_counts(read_raw(spark, tables_dir, S.LOCATION), ["utm_source", "utm_medium", "utm_campaign"]))
    return SP.usual_spellings(store(counts, "tag_counts"))


#: The dates over which campaigns are compared.
AUDIENCE_DATES = (dt.date(2024, 1, 16), dt.date(2024, 3, 15))


def campaign_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of each pair of campaigns over some weeks, from stored daily summaries."""
    r = read_raw_tables(spark, tables_dir)
    audiences = store(campaign_audiences(r.browser, r.location, r.device), "campaign_audiences")
    return audience_overlap(audiences, *AUDIENCE_DATES)


# -- Daily activity --------------------------------------------------------------------

def _read_daily(spark: SparkSession, path: str) -> DataFrame:
    schema = "device_type string, geo_country string, events bigint, users bigint, event_date date"
    return spark.read.schema(schema).parquet(path).select(
        "event_date", "device_type", "geo_country", "events", "users")


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity, stored partitioned by event date and read back."""
    path = _warehouse(spark, "daily_activity").root + "/daily_activity"
    R.write_daily(_daily(P.wide_events(read_raw_tables(spark, tables_dir))), path)
    return _read_daily(spark, path)


def daily_activity_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity with sketched distinct clicks."""
    return _daily(P.wide_events(read_raw_tables(spark, tables_dir)), approx_users=True)


def daily_activity_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct clicks per event date and continent."""
    return _by_continent(P.wide_events(read_raw_tables(spark, tables_dir)),
                         read_countries(spark, tables_dir))


def campaign_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct clicks per event date and normalised campaign tags."""
    r = _cleaned(spark, tables_dir)
    return _campaign_daily(r.browser, P.normalize_location(r.location))


# Raw rows loaded before this instant are what stored tables were built from; later ones are new.
UPDATE_CUTOFF = "2024-03-15 00:00:00"


def _old_and_new(spark: SparkSession, tables_dir: str) -> tuple[Raw, Raw]:
    raw = read_raw_tables(spark, tables_dir)
    cutoff = F.lit(UPDATE_CUTOFF + "Z").cast("timestamp")
    return (raw.map(lambda df, e: df.where(F.col(S.LOADED_AT) < cutoff)),
            raw.map(lambda df, e: df.where(F.col(S.LOADED_AT) >= cutoff)))


def update_marts_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build two marts from the rows before the cutoff, update them with the rest; what changed.

    Returned are the groups of user activity that were added, changed or removed.
    """
    old, new = _old_and_new(spark, tables_dir)
    wh = _warehouse(spark, "update_marts_from_changes")
    clock = now_seconds()
    stored = {name: spark.read.parquet(L.publish_mart(
        R.MART_BUILDERS[name](old, J.EMPTY, clock), name, wh, "before")) for name in GROUPS}
    changes = update_marts(spark, old, new, stored, wh)
    return changes["user_activity"].drop("conversion_flag")


def refresh_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily activity of rows loaded before the cutoff, refresh it with the rest."""
    old, new = _old_and_new(spark, tables_dir)
    path = _warehouse(spark, "refresh_daily").root + "/daily_activity"
    R.write_daily(_daily(P.wide_events(old)), path)
    R.refresh_daily(spark, old, new, path)
    return _read_daily(spark, path)
