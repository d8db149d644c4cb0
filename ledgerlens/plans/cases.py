"""Case handling from the log of status changes.

The case tool writes one event per change.  Events can repeat, arrive late and spell a
status in other case or with spaces around it.  Their order is that of the
changes, never of their arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schema import DOMAINS, FLAGS
from ledgerlens.sources.snapshots import commit, new_version, version_path

STATUSES = DOMAINS["compliance_flags", "status"]
CLOSED = ("Cleared", "Reported to FinCEN")


def named_status() -> Column:
    """The event's status as the alert table spells it, NULL if it names none."""
    known = F.create_map(*[F.lit(x) for s in STATUSES for x in (s.lower(), s)])
    return F.try_element_at(known, F.lower(F.trim("new_status")))


def case_events(history: DataFrame) -> DataFrame:
    """One row per event with its ``status``."""
    return history.dropDuplicates(["event_id"]).withColumn("status", named_status())


def _hours(start: Column, end: Column) -> Column:
    """Hours between timestamps without zone, to the microsecond."""
    gap = end - start
    return (F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap) + F.extract(F.lit("MINUTE"), gap) / 60
            + F.extract(F.lit("SECOND"), gap).cast("double") / 3600)


def case_status_timeline(history: DataFrame) -> DataFrame:
    """Each alert's spells of one status: number, begin, end and length in hours.

    The last spell has no end; its hours run to the latest change of any case.
    """
    events = case_events(history).where("status is not null")
    of_case = Window.partitionBy("flag_id").orderBy("changed_at", "event_id")
    before = F.lag("status").over(of_case)
    spells = events.withColumn("starts", before.isNull() | (before != F.col("status"))).where("starts")
    latest = events.agg(F.max("changed_at")).scalar()
    return (spells.select("flag_id", F.row_number().over(of_case).alias("spell_no"), "status",
                          F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(of_case).alias("valid_to"))
            .withColumn("hours_in_status", _hours(F.col("valid_from"), F.coalesce("valid_to", latest))))


def analyst_throughput(history: DataFrame) -> DataFrame:
    """Cases closed per analyst and month: how they ended, how long they were open, how many came back.

    A case closes when it is cleared or reported after it was open.  Its hours run from the
    first event since it was last closed.  A case that is closed twice counts twice.
    """
    events = case_events(history).where("status is not null").withColumn("closed", F.col("status").isin(*CLOSED))
    order = Window.partitionBy("flag_id").orderBy("changed_at", "event_id")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    closings = (events
                .withColumn("round", F.coalesce(F.sum(F.col("closed").cast("int")).over(order.rowsBetween(first, -1)), F.lit(0)))
                .withColumn("was_open", ~F.lag("closed").over(order))
                .withColumn("again", F.coalesce(F.bool_or(~F.col("closed")).over(order.rowsBetween(1, last)), F.lit(False)))
                .withColumn("opened_at", F.min("changed_at").over(Window.partitionBy("flag_id", "round")))
                .where("closed and was_open"))
    return (closings.groupBy("analyst", F.trunc("changed_at", "month").alias("month"))
            .agg(F.count_if(F.col("status") == "Cleared").alias("cleared"),
                 F.count_if(F.col("status") != "Cleared").alias("reported"), F.count_if("again").alias("reopened"),
                 F.avg(_hours(F.col("opened_at"), F.col("changed_at"))).alias("mean_hours")))


def sync_case_status(alerts: DataFrame, history: DataFrame, target_root: str) -> DataFrame:
    """Publish the alert table with every case as its last event left it, and return it read back.

    ``status`` is that of the last event, ``analyst_assigned`` the last analyst named, and
    ``resolved_at`` the time of the last event if it closed the case.  Alerts without
    events stay as they are.  Events of an unknown status or alert change nothing and
    are kept in the table ``rejected_case_events`` with a ``reason``.
    """
    spark = alerts.sparkSession
    names = FLAGS.fieldNames()
    one = alerts.dropDuplicates(["flag_id"]).select(*names)
    events = case_events(history)
    valid = events.where("status is not null")
    last = valid.groupBy("flag_id").agg(
        F.max(F.struct("changed_at", "event_id", "status")).alias("last"),
        F.max(F.when(F.col("analyst").isNotNull(), F.struct("changed_at", "event_id", "analyst"))).alias("named"))
    new = {"status": F.col("last.status"), "analyst_assigned": F.coalesce("named.analyst", "analyst_assigned"),
           "resolved_at": F.when(F.col("last.status").isin(*CLOSED), F.col("last.changed_at"))}
    synced = one.join(last, "flag_id", "left").select(
        *[F.when(F.col("last").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in names])
    apart = (events.where("status is null").withColumn("reason", F.lit("unknown_status"))
             .unionByName(valid.join(one, "flag_id", "left_anti").withColumn("reason", F.lit("unknown_alert")))
             .drop("status"))
    version = new_version()
    tables = {"compliance_flags": synced, "rejected_case_events": apart}
    for name, rows in tables.items():
        rows.write.parquet(version_path(target_root, version, name))
    commit(spark, target_root, version, list(tables))
    return spark.read.schema(FLAGS).parquet(version_path(target_root, version, "compliance_flags"))


_EVENTS = f"""WITH events AS (
  SELECT DISTINCT h.event_id, h.flag_id, h.changed_at, h.analyst, s.status,
         s.status IN ('Cleared', 'Reported to FinCEN') AS closed
  FROM case_history h JOIN (SELECT unnest({STATUSES}) AS status) s ON lower(trim(h.new_status, ' ')) = lower(s.status))"""

CASE_STATUS_TIMELINE_SQL = _EVENTS + """,
spells AS (SELECT * FROM events
           QUALIFY lag(status) OVER (PARTITION BY flag_id ORDER BY changed_at, event_id) IS DISTINCT FROM status)
SELECT flag_id, row_number() OVER w AS spell_no, status, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       date_diff('microsecond', changed_at, coalesce(lead(changed_at) OVER w, (SELECT max(changed_at) FROM events)))
         / 3.6e9 AS hours_in_status
FROM spells WINDOW w AS (PARTITION BY flag_id ORDER BY changed_at, event_id)
"""

# Closings found by looking back and ahead with subqueries.
ANALYST_THROUGHPUT_SQL = _EVENTS + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY flag_id ORDER BY changed_at, event_id) AS n FROM events),
closings AS (
  SELECT c.*, (SELECT coalesce(max(b.n), 0) FROM numbered b WHERE b.flag_id = c.flag_id AND b.n < c.n AND b.closed) AS since
  FROM numbered c JOIN numbered p ON p.flag_id = c.flag_id AND p.n = c.n - 1
  WHERE c.closed AND NOT p.closed)
SELECT c.analyst, CAST(date_trunc('month', c.changed_at) AS DATE) AS month,
       count(*) FILTER (WHERE c.status = 'Cleared') AS cleared, count(*) FILTER (WHERE c.status <> 'Cleared') AS reported,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM numbered a WHERE a.flag_id = c.flag_id AND a.n > c.n AND NOT a.closed))
         AS reopened,
       avg(date_diff('microsecond', o.changed_at, c.changed_at) / 3.6e9) AS mean_hours
FROM closings c JOIN numbered o ON o.flag_id = c.flag_id AND o.n = c.since + 1
GROUP BY ALL
"""

SYNC_CASE_STATUS_SQL = _EVENTS + """,
last AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY flag_id ORDER BY changed_at DESC, event_id DESC) = 1),
named AS (SELECT * FROM events WHERE analyst IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY flag_id ORDER BY changed_at DESC, event_id DESC) = 1)
SELECT a.* REPLACE (
  coalesce(l.status, a.status) AS status, coalesce(n.analyst, a.analyst_assigned) AS analyst_assigned,
  CASE WHEN l.flag_id IS NULL THEN a.resolved_at WHEN l.closed THEN l.changed_at END AS resolved_at)
FROM (SELECT DISTINCT * FROM compliance_flags) a LEFT JOIN last l ON l.flag_id = a.flag_id
LEFT JOIN named n ON n.flag_id = a.flag_id
"""
