"""Repair conversations so that they follow the roles of a dialogue.

A dialogue is empty, or an optional system turn and then one or more pairs of a
user turn and an assistant turn.  Turns may be kept, deleted, given another role
or inserted, each at a price, and every conversation gets its cheapest repair.

The repair is a generalised LR parse of the role initials.  Each turn may be
edited in several ways, so the parser follows all of them at once on a
graph-structured stack; where two ways reach the same stack top, the one with the
smaller (cost, audit) stays.  What lies on the stacks and how their costs and
audits compare takes few different forms, so each step is worked out once and
then looked up.

Turns are dealt out by ranges of (conversation, turn), which splits a very long
conversation over many tasks.  What comes together for one conversation is a
letter or two for each turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# LR table of the grammar  dialogue: nothing | pairs | s pairs;  pairs: u a | pairs u a
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}, 7: {"u": 5}}
REDUCED = {3: 2, 6: 3}  # states that complete "pairs", and how many symbols it takes off the stack
GOTO = {0: 4, 1: 7}  # the state after "pairs"
ACCEPTED = {0, 4, 7}

Stack = tuple  # (state, stack below)
#: Stacks with their extra cost over the cheapest, in the order of their audits.
Frontier = tuple[tuple[Stack, int], ...]
START: Frontier = (((0, None), 0),)


def _shift(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of this role, or None if none may come here."""
    state = SHIFT.get(stack[0], {}).get(role)
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCED:
        for _ in range(REDUCED[state]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


def _insertions(stack: Stack) -> Iterator[tuple[Stack, int, str]]:
    """The stack itself and after one or two inserted turns; more would only repeat these."""
    cost, script = 0, ""
    yield stack, cost, script
    for _ in range(2):
        role = next(r for r in "ua" if _shift(stack, r))
        stack, cost, script = _shift(stack, role), cost + INSERT, f"{script}I{role}"
        yield stack, cost, script


@lru_cache(maxsize=None)
def _step(frontier: Frontier, role: str, fault: str) -> tuple[Frontier, int, tuple[tuple[int, str], ...]]:
    """Read one turn: the next frontier, the cost common to all of it, and for
    each of its stacks the one it came from with the edits made.

    Edits are written as pairs of letters: the edit, then the role that results.
    No series of edits up to one turn begins another, so the order of the
    stacks' audits follows from where they came from and the last edits.
    """
    best: dict[int, tuple] = {}
    for rank, (start, paid) in enumerate(frontier):
        for stack, inserted, script in _insertions(start):
            ways = [("D-", DELETE, stack)]
            if fault not in "bd":
                more = TRUNCATED if fault == "t" else 0
                ways.append((f"K{role}", more, _shift(stack, role)))
                ways += [(f"R{r}", REROLE + more, _shift(stack, r)) for r in "ua" if r != role]
            for edit, price, top in ways:
                if top:
                    found = (paid + inserted + price, rank, script + edit, top)
                    best[top[0]] = min(best.get(top[0], found), found)
    kept = sorted(best.values(), key=lambda way: way[1:3])
    least = min(way[0] for way in kept)
    return (tuple((way[3], way[0] - least) for way in kept), least, tuple(way[1:3] for way in kept))


def cheapest_repair(roles: str, faults: str) -> tuple[int, list[str]]:
    """The cost of the repair and the edits at every turn; the last turn also has those after it.

    ``roles`` has the initial of each turn's role; ``faults`` has ``b`` or ``d``
    where the turn must go, ``t`` where it is truncated, else ``-``.
    """
    frontier, cost, origins = START, 0, []
    for role, fault in zip(roles, faults):
        frontier, more, came = _step(frontier, role, fault)
        cost += more
        origins.append(came)
    extra, rank, script = min((paid + inserted, rank, script) for rank, (start, paid) in enumerate(frontier)
                              for stack, inserted, script in _insertions(start) if stack[0] in ACCEPTED)
    scripts = [script]
    for came in reversed(origins):
        rank, script = came[rank]
        scripts.append(script)
    scripts.reverse()
    if origins:
        scripts[-2:] = ["".join(scripts[-2:])]
    return cost + extra, scripts


def _same_conversation(one: str, other: str) -> Column:
    return F.col(f"{one}.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, part, fault): ``place`` rises with
    (conv_id, turn, role, text), nulls first, and ``part`` is the task that holds the turn.

    The first fault of a turn counts: ``b`` blank, ``d`` the same role and text as an
    earlier turn, ``t`` truncated (it does not end in . ! or ?), else ``-``.
    """
    key = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = stored(rows.repartitionByRange(*key).sortWithinPartitions(*key)
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("place", 33)), "turns_in_order")
    repeated = stored(placed.groupBy("conv_id", "role", F.md5("text").alias("digest"))
                      .agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1"), "repeated_turns")
    end = F.right(F.rtrim("t.text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(end == "", "b").when(F.col("place") > F.col("earliest"), "d")
             .when(~end.isin(".", "!", "?"), "t").otherwise("-"))
    same = _same_conversation("t", "r") & F.expr("t.role = r.role and md5(t.text) = r.digest")
    return placed.alias("t").join(repeated.alias("r"), same, "left").select("t.*", fault.alias("fault"))


def _repair(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_repair(*both) for both in zip(roles, faults)], columns=["cost", "scripts"])


def repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation: its turns as letters (``roles``, ``faults``), the
    ``cost`` and the ``scripts`` of its cheapest repair, and the ``pieces`` it lies in."""
    initial = F.substring("role", 1, 1)
    letters = F.sort_array(F.collect_list(F.struct(
        "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"), "fault")))
    pieces = ordered.groupBy("conv_id", "part").agg(F.min("place").alias("start"), letters.alias("turns")).select(
        "conv_id", F.struct("part", "start", F.size("turns").alias("n"), F.array_join("turns.role", "").alias("roles"),
                            F.array_join("turns.fault", "").alias("faults")).alias("piece"))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select(
        "conv_id", "pieces", *[F.array_join(f"pieces.{c}", "").alias(c) for c in ("roles", "faults")])
    repair = F.pandas_udf(_repair, "cost long, scripts array<string>")
    return whole.withColumn("repair", repair("roles", "faults")).select(
        "conv_id", "roles", "faults", "repair.cost", "repair.scripts",
        F.transform("pieces", lambda p: F.struct(p.part.alias("part"), p.start.alias("start"), p.n.alias("n"))).alias("pieces"))


def repaired_turns(ordered: DataFrame, repaired: DataFrame) -> DataFrame:
    """(conv_id, place, step, edit, role, text): every edit of the repair in order.

    ``edit`` is K (kept), R (given another role), I (inserted, without text) or
    D (deleted, shown as it was); the turns of the result are those not deleted.
    """
    before = F.aggregate(F.slice("pieces", 1, F.col("at")), F.lit(0), lambda n, p: n + p.n)
    scripts = stored(
        repaired.select("conv_id", "scripts", "pieces", F.posexplode("pieces").alias("at", "piece"))
        .select("conv_id", "piece.part", "piece.start", F.slice("scripts", before + 1, F.col("piece.n")).alias("scripts")),
        "turn_edits")
    rows = ordered.alias("t").join(scripts.alias("s"), _same_conversation("t", "s") & F.expr("t.part = s.part")).select(
        "t.conv_id", "place", "role", "text", F.get("scripts", (F.col("place") - F.col("start")).cast("int")).alias("script"))
    edits = F.filter(F.split("script", "(?<=\\G..)"), lambda e: e != "")
    became = F.col("change").substr(2, 1)
    edit = F.col("change").substr(1, 1)
    return rows.select("*", F.posexplode(edits).alias("step", "change")).select(
        "conv_id", "place", "step", edit.alias("edit"),
        F.when(edit.isin("K", "D"), F.col("role")).when(became == "u", ROLES["u"]).otherwise(ROLES["a"]).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A running hash over the turns of each conversation, which come in order."""
    current, digest = None, None
    for batch in batches:
        ids, hashes = [], []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            line = ":".join(turn).encode()
            if digest is not None and conv_id == current:
                digest.update(b"\n" + line)
                continue
            if digest is not None:
                ids.append(current)
                hashes.append(digest.hexdigest())
            current, digest = conv_id, hashlib.sha256(line)
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(hashes, pa.string())],
                                         ["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type),
                                          pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): what was wrong and its repair.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other; ``cost`` and
    ``audit`` (initials of the edits) describe the cheapest repair, the first in
    ASCII order among equals; ``repaired_sha256`` covers the lines ``role:text`` of
    its result.  A null role or text reads as one space; turns without a number come
    first; turns without a conversation belong together.  Other columns are ignored.
    The digest of a conversation is taken in one task, turn by turn.
    """
    ordered = stored(in_order(turns), "turn_faults")
    repaired = stored(repairs(ordered), "conversation_repairs")
    left = repaired_turns(ordered, repaired).where("edit <> 'D'")
    key = turns.schema["conv_id"].dataType.simpleString()
    digests = (left.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
               .select("conv_id", "role", "text").mapInArrow(_digests, f"conv_id {key}, repaired_sha256 string"))
    gaps = (ordered.groupBy("conv_id", "turn").count().groupBy("conv_id")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")))

    def faults(letter: str) -> Column:
        return F.regexp_count("faults", F.lit(letter)).cast("long")

    return (repaired.alias("c").join(gaps.alias("g"), _same_conversation("c", "g"))
            .join(digests.alias("d"), _same_conversation("c", "d"), "left")
            .select("c.conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), faults("b").alias("blank"),
                    faults("d").alias("duplicate"), faults("t").alias("truncated"),
                    F.regexp_count("roles", F.lit("(?!su|ua|au).(?=.)")).cast("long").alias("illegal"), "cost",
                    F.regexp_replace(F.array_join("scripts", ""), "(.).", "$1").alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
