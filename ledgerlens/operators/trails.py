"""Following things that move from holder to holder, hop by hop.

A move leads on to the moves that its receiver makes soon afterwards.  Each round
finds the moves one hop further on.  It asks, for every move of an account that the
round before reached, when that account last received something on the trail.
Only the latest such receipt matters, so receipts and moves are never paired:
they are sorted together by account and hour, and each hour starts with the latest
receipt of the hours before.  No task holds more than an hour of one account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.windows import interval, whole_seconds
from ledgerlens.session import stored_once


def _led_on(moves: DataFrame, receipts: DataFrame, span_seconds: int) -> DataFrame:
    """The moves whose sender is the receiver of one of ``receipts`` made before, at most ``span`` ago."""
    hour = F.floor(whole_seconds("at") / 3600).alias("hour")
    received = receipts.select(F.col("receiver").alias("account"), "at", hour, F.col("at").alias("receipt"))
    sent = moves.select(F.col("sender").alias("account"), "at", hour, "id", "receiver")
    latest = received.unionByName(sent, allowMissingColumns=True).groupBy("account", "hour").agg(F.max("receipt").alias("last"))
    hours_before = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (latest.select("account", "hour", F.max("last").over(hours_before).alias("receipt"))
               .where("receipt is not null").withColumn("at", F.col("receipt")))
    # At one instant moves come first, for a receipt must be earlier than the move.
    order = Window.partitionBy("account", "hour").orderBy("at", F.col("receipt").isNotNull())
    both = sent.unionByName(received, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    return (both.withColumn("last", F.max("receipt").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where(F.col("receipt").isNull() & (F.col("last") >= F.col("at") - interval(span_seconds)))
            .select("id", F.col("account").alias("sender"), "receiver", "at"))


def follow(moves: DataFrame, start: DataFrame, span_seconds: int) -> DataFrame:
    """All moves that ``start`` leads to, with the fewest ``hops`` from it (0 for those named there).

    ``moves`` has one row per ``id`` with ``sender``, ``receiver`` and the time ``at``;
    ``start`` has ``id``.  A move follows another if its sender received that one
    before it and at most ``span_seconds`` ago.  The number of hops has no limit.
    """
    moves = stored_once(moves.select("id", "sender", "receiver", "at"), "moves")
    reached = stored_once(moves.join(start, "id", "left_semi"), "trail")
    trail, hops = reached.withColumn("hops", F.lit(0)), 0
    while not reached.isEmpty():
        hops += 1
        holders = reached.select(F.col("receiver").alias("sender")).distinct()
        ahead = moves.join(holders, "sender", "left_semi").join(trail, "id", "left_anti")
        reached = stored_once(_led_on(ahead, reached, span_seconds), "trail")
        trail = trail.unionByName(reached.withColumn("hops", F.lit(hops)))
        if hops % 20 == 0:  # a long trail is one table again, not a union of all rounds
            trail = stored_once(trail, "trail")
    return trail
