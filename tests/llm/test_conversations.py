"""Conversation repair against a search over all series of edits. All turns are made up for the tests."""

import hashlib
import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.conversations import cheapest_repair, in_order, repair_report, repaired_turns, repairs

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, place string, part long, fault double"


def search(roles, faults):
    """(cost, audit) of the cheapest repair, by trying edits in order of (cost, audit)."""
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, roles_out = heapq.heappop(ways)
        if i == len(roles) and last in ("", "a"):
            return cost, audit, roles_out
        if (i, last) in done:
            continue
        done.add((i, last))
        for new in "ua":
            if (last, new) in NEXT:
                heapq.heappush(ways, (cost + 2, audit + "I", i, new, (*roles_out, (None, new))))
        if i < len(roles):
            heapq.heappush(ways, (cost + 3, audit + "D", i + 1, last, roles_out))
            if faults[i] not in "bd":
                more = int(faults[i] == "t")
                for new in {roles[i], "u", "a"}:
                    if (last, new) in NEXT:
                        letter, price = ("K", 0) if new == roles[i] else ("R", 2)
                        heapq.heappush(ways, (cost + price + more, audit + letter, i + 1, NEXT[last, new],
                                              (*roles_out, (i, new if letter == "R" else None))))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suao"), st.sampled_from("---tbd")), max_size=9))
def test_cheapest_repair(turns):
    roles, faults = "".join(t[0] for t in turns), "".join(t[1] for t in turns)
    cost, scripts = cheapest_repair(roles, faults)
    assert (cost, "".join(scripts)[::2]) == search(roles, faults)[:2]
    assert len(scripts) == max(1, len(turns))


def expected(rows):
    """The report of each conversation, one conversation at a time."""
    for conv_id in {r[0] for r in rows}:
        turns = [(t is not None, t or 0, " " if role is None else role, " " if text is None else text)
                 for c, t, role, text in rows if c == conv_id]
        turns.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        faults, seen = "", set()
        for *_, role, text in turns:
            letters = re.findall(r"[^\x20\x09-\x0D]", text)
            faults += ("b" if not letters else "d" if (role, text) in seen else "-" if letters[-1] in ".!?" else "t")
            seen.add((role, text))
        roles = "".join(t[2][:1] if t[2][:1] in ("s", "u", "a") else "o" for t in turns)
        cost, audit, out = search(roles, faults)
        lines = [f"{NAMES[new] if new else turns[i][2]}:{'' if i is None else turns[i][3]}" for i, new in out]
        numbers = {t[1] for t in turns if t[0]}
        yield (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               *[faults.count(f) for f in "bdt"], sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
               cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_on_odd_conversations(spark):
    long = [(7, i, "user" if i % 3 else "assistant", f"turn {i % 90}.") for i in range(700)]
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi"), (1, 5, "user", "So?"),
            (2, 0, "user", None), (2, 1, None, "x."), (2, None, "assistant", "First!"), (2, None, None, None),
            (3, 4, "user", "Same."), (3, 4, "user", "Same."), (3, 4, "user", "Same."), (3, 9, "assistant", "End. \x0b\n"),
            (4, None, "user", "   "), (5, 1, "", "é."), (5, 2, "User", "!"), (5, 3, "assistant", "a" * 200_000),
            (None, 1, "user", "No conversation."), (None, 2, "assistant", "None."), (6, -3, "system", "Only.")] + long
    df = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in repair_report(df).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_repaired_turns_follow_the_grammar(spark):
    rows = [(1, 0, "assistant", "Yes."), (1, 1, "assistant", "No."), (1, 2, "user", ""), (2, 0, "user", "Why?")]
    ordered = in_order(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    edits = repaired_turns(ordered, repairs(ordered)).orderBy("conv_id", "place", "step").collect()
    left = {c: "".join(r.role[0] for r in edits if r.conv_id == c and r.edit != "D") for c in (1, 2)}
    assert left == {1: "ua", 2: "ua"}
    assert all(r.text == "" for r in edits if r.edit == "I")


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
