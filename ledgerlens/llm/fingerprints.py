"""Document fingerprints that tell how two versions differ.

A fingerprint is an invertible Bloom lookup table over the pieces of a text:
its sentences, and groups of words of the long ones.  Every distinct piece has a 64-bit digest and falls into one cell of each of
three sections; a cell holds the number of its digests, their exclusive or, and
that of their check codes.  Subtracting two tables cancels the pieces that
both versions have.  A cell with one digest left gives it away; taking it out of
its other cells frees the next.  If that gets stuck the difference is too
large for the table, and one is tried that has room for both texts.

All of it is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of a section in the fingerprint.
SECTION = 8
#: Characters from which on a sentence is cut into groups of words, and the most words in a group.
LONG, GROUP = 60, 10
_SENTENCE_END = r"""\n|\s(?<=[.!?…]["'”’»)\]]{0,2}\s)|(?<=[。！？])"""
#: White space; in a run of characters without any, each one after the first 32 counts as a word.
_WORD_END = r"\s+|(?<=\S{32})"


def _word_groups(sentence: Column) -> Column:
    """Digests of a sentence's groups of words.

    About one word in 32 begins a group wherever it stands, so that an inserted
    word leaves later groups as they were.
    """
    def cut(words: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (i == 0) | (words[i] % 32 == 0))
        short = _with(begins, lambda at: F.flatten(F.transform(at, lambda begin, i: F.sequence(
            begin, F.coalesce(F.get(at, i + 1), F.size(words)) - 1, F.lit(GROUP)))))
        return _with(short, lambda at: F.transform(at, lambda begin, i: F.xxhash64(
            F.slice(words, begin + 1, F.coalesce(F.get(at, i + 1), F.size(words)) - begin))))

    return _with(F.transform(F.split(F.trim(sentence), _WORD_END), lambda x: F.xxhash64(x)), cut)


def pieces(text: Column) -> Column:
    """Digests of the distinct pieces of a text: its sentences, and groups of words of long ones."""
    sentences = F.filter(F.split(F.coalesce(text, F.lit("")), _SENTENCE_END), lambda x: F.trim(x) != "")
    return F.array_distinct(F.flatten(F.transform(sentences, lambda x: F.when(
        F.char_length(x) < LONG, F.array(F.xxhash64(x))).otherwise(_word_groups(x)))))


def _mixed(digest: Column) -> Column:
    """A digest hashed once more: its check code, and its place where digests are dealt out anew."""
    return F.xxhash64(digest, F.lit(1))


def _check(mixed: Column) -> Column:
    return mixed.bitwiseAND(F.lit(0xFFFFFFFF))


def _cell(bits: Column, section: int, size: Column) -> Column:
    """Where a digest lies in a table: each section goes by 21 bits of its own."""
    own = F.shiftrightunsigned(bits, 21 * section).bitwiseAND(F.lit(0x1FFFFF))
    return (F.lit(section) * size + own % size).cast("int")


def _spread(digests: Column, size: Column, anew: bool) -> Column:
    """Each signed digest as three cells that hold nothing else, dealt out by the digest or ``anew``."""
    def section(all_: Column, s: int) -> Column:
        return F.transform(all_, lambda d: F.struct(
            _cell(d["mixed"] if anew else d["key"], s, size).alias("cell"), d["n"].alias("n"), d["key"].alias("key"),
            _check(d["mixed"]).alias("check")))

    return _with(digests, lambda x: F.concat(*[section(x, s) for s in range(3)]))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value evaluated only once.

    Unlike ``transform``, ``aggregate`` does not copy what it passes on.
    """
    return F.aggregate(F.array(F.lit(0)), value, lambda x, _: x, lambda x: use(x))


def _merged(cells: Column) -> Column:
    """One entry for each cell, in order; entries of the same cell add up and empty ones go."""
    def add(sum_: Column, new: Column) -> Column:
        return F.struct(new["cell"].alias("cell"), (sum_["n"] + new["n"]).alias("n"),
                        sum_["key"].bitwiseXOR(new["key"]).alias("key"),
                        sum_["check"].bitwiseXOR(new["check"]).alias("check"))

    def sums(entries: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(entries) - 1),
                          lambda i: (i == 0) | (entries[i]["cell"] != entries[i - 1]["cell"]))

        def total(begin: Column, end: Column) -> Column:
            return F.when(end - begin == 1, entries[begin]).otherwise(
                F.aggregate(F.slice(entries, begin + 2, end - begin - 1), entries[begin], add))

        return _with(begins, lambda at: F.transform(at, lambda begin, i: total(
            begin, F.coalesce(F.get(at, i + 1), F.size(entries)))))

    summed = _with(F.sort_array(cells), lambda x: F.when(F.size(x) > 0, sums(x)).otherwise(x))
    return F.filter(summed, lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0))


def _signed(digests: Column, sign: int) -> Column:
    return F.transform(digests, lambda d: F.struct(F.lit(sign).alias("n"), d.alias("key"), _mixed(d).alias("mixed")))


def table(digests: Column) -> Column:
    """The lookup table of a text's digests that is its fingerprint."""
    return _merged(_spread(_signed(digests, 1), F.lit(SECTION), False))


def subtract(one: Column, two: Column) -> Column:
    """One fingerprint's table minus another's.

    Pieces that both have cancel.
    """
    negative = F.transform(two, lambda c: F.struct(c["cell"].alias("cell"), (-c["n"]).alias("n"), c["key"].alias("key"),
                                                   c["check"].alias("check")))
    return _merged(F.concat(one, negative))


def peel(cells: Column, size: Column, anew: bool = False) -> Column:
    """Digests that a subtracted table still holds, of either version; null if the
    table is too small to tell."""
    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("stuck"))

    def turn(state: Column, _: Column) -> Column:
        def alone(n: int) -> Column:
            pure = F.filter(state["cells"], lambda c: (c["n"] == n) & (_check(_mixed(c["key"])) == c["check"]))
            return F.array_distinct(F.transform(pure, lambda c: c["key"]))

        def take(new: Column) -> Column:
            gone = F.concat(_signed(new["ours"], -1), _signed(new["theirs"], 1))
            return F.struct(_merged(F.concat(state["cells"], _spread(gone, size, anew))).alias("cells"),
                            F.concat(state["found"], new["ours"], new["theirs"]).alias("found"),
                            (F.size(new["ours"]) + F.size(new["theirs"]) == 0).alias("stuck"))

        new = F.struct(alone(1).alias("ours"), alone(-1).alias("theirs"))
        return F.when(state["stuck"] | (F.size(state["cells"]) == 0), state).otherwise(_with(new, take))

    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, turn,
                       lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def difference(one: Column, two: Column, tables: tuple[Column, Column] | None = None) -> Column:
    """Digests in which two piece sets differ.

    They come from the sets' ``tables``, or from a larger one that deals them out
    anew.  Should that get stuck too, the sets themselves are compared.
    """
    def larger(size: Column) -> Column:
        return peel(_merged(_spread(F.concat(_signed(one, 1), _signed(two, -1)), size, True)), size, True)

    return F.coalesce(peel(subtract(*(tables or (table(one), table(two)))), F.lit(SECTION)),
                      _with(F.size(one) + F.size(two) + 8, larger),
                      F.concat(F.array_except(one, two), F.array_except(two, one)))


def likeness(one: Column, two: Column, tables: tuple[Column, Column] | None = None) -> Column:
    """Shared pieces as a fraction of all that either version has.

    1 for two texts without pieces.
    """
    total = F.size(one) + F.size(two)
    return F.when(total == 0, 1.0).otherwise(
        _with(F.size(difference(one, two, tables)), lambda apart: (total - apart) / (total + apart)))


def fingerprint(cells: Column) -> Column:
    """A table as text: cell, number, digests and check codes in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(
        ":", F.hex(c["cell"]), F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), " ")


def compare_versions(rows: DataFrame, fingerprints: dict[str, str], near: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with fingerprints of text columns and likenesses between them.

    ``fingerprints`` maps new columns to text columns, ``near`` maps new columns
    to pairs of text columns.  Null texts count as empty.  Equal texts have equal
    fingerprints and a likeness of 1.
    """
    texts = sorted({*fingerprints.values(), *(t for pair in near.values() for t in pair)})
    held = {t: (F.col(f"_pieces_{i}"), F.col(f"_table_{i}")) for i, t in enumerate(texts)}
    digests = rows.withColumns({f"_pieces_{i}": pieces(F.col(t)) for i, t in enumerate(texts)})
    tables = digests.withColumns({f"_table_{i}": table(F.col(f"_pieces_{i}")) for i in range(len(texts))})
    new = {name: fingerprint(held[t][1]) for name, t in fingerprints.items()}
    new |= {name: likeness(held[a][0], held[b][0], (held[a][1], held[b][1])) for name, (a, b) in near.items()}
    return tables.withColumns(new).drop(*[f"_{kind}_{i}" for kind in ("pieces", "table") for i in range(len(texts))])
