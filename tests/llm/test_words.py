"""Batches of texts stay small, and lose or reorder nothing."""

import pyarrow as pa

from ledgerlens.llm.words import small_batches


def test_batches_hold_half_a_megabyte_or_one_longer_text():
    texts = ["x" * 100_000] * 30 + [None, "y" * 2_000_000, ""] + ["z" * 300_000] * 4
    parts = list(small_batches(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert all(part.num_rows == 1 or sum(len(t or "") for t in part.column("text").to_pylist()) <= 1 << 19 for part in parts)
