"""Late arrivals: how far browser events trail their load, per load month.

Raw partitions follow load time, so a late event lands in the month it was loaded, not
the month it happened. This report sizes that gap for reprocessing decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import date_or_null, load_month, utc_date

# An event loaded more than this many days after its event date counts as late.
LATE_AFTER_DAYS = 1


def late_arrivals(browser: DataFrame) -> DataFrame:
    """Per UTC load month: rows, undated rows, late rows and the largest lag in days.

    The event date is the first ten characters of the event time (NULL when not a
    valid date; such rows are counted as undated, not late).
    """
    lag = F.datediff(utc_date(F.col("_loaded_at")), date_or_null(F.col("event_timestamp")))
    return (browser.select(load_month(F.col("_loaded_at")).alias("load_month"), lag.alias("_lag"))
            .groupBy("load_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_lag").isNull()).cast("long").alias("undated_rows"),
                 F.count_if(F.col("_lag") > LATE_AFTER_DAYS).cast("long").alias("late_rows"),
                 F.max("_lag").alias("max_lag_days")))


# -- Reference SQL (DuckDB) ------------------------------------------------------------

LATE_ARRIVALS_SQL = f"""
WITH b AS (
  SELECT CAST(strftime(timezone('UTC', _loaded_at), '%Y%m') AS INTEGER) AS load_month,
         date_diff('day',
                   CASE WHEN regexp_full_match(substr(event_timestamp, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        THEN TRY_CAST(substr(event_timestamp, 1, 10) AS DATE) END,
                   CAST(timezone('UTC', _loaded_at) AS DATE)) AS lag
  FROM browser_events)
SELECT load_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag IS NULL) AS BIGINT) AS undated_rows,
       CAST(count(*) FILTER (WHERE lag > {LATE_AFTER_DAYS}) AS BIGINT) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM b GROUP BY load_month
"""
