"""Byte-level BPE by tree reduction: encode pieces, join neighbours.

A long text is halved until its pieces are small; each piece is encoded by
itself.  Joining two neighbours encodes anew only a window around the seam.  The
window grows on both sides until it ends at cuts between a visible character and
white space.  The split pattern never matches across such a cut, so the ids outside
the window are those of the whole text.  Decoding joins bytes up the same
kind of tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, packed, unpacked
from ledgerlens.llm.tokenizing import texts_of, tokenizer_file
from ledgerlens.llm.words import small_batches

#: Splits a text before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded in one piece.
PIECE = 1 << 14
#: Characters to either side of a seam in the first window.
WINDOW = 64
# White space as the split pattern has it; Python's own class also holds the characters 28 to 31.
_SPACE = r"[^\S\x1c-\x1f]"
_CUT = re.compile(rf"(?<!{_SPACE})(?={_SPACE})")
_WORKER: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of this worker process for a file of ranks."""
    if path not in _WORKER:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _WORKER[path] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _WORKER[path]


def _last_cut(text: str, begin: int, seam: int) -> int:
    """The last cut from which a window can start before the seam, or the text's begin."""
    reach = WINDOW
    while True:
        low = max(begin, seam - reach)
        cuts = [m.start() for m in _CUT.finditer(text, max(low, begin + 1), seam) if m.start() < seam]
        if cuts or low == begin:
            return cuts[-1] if cuts else begin
        reach *= 2


def encode(text: str, encoder: tiktoken.Encoding, piece: int = PIECE) -> list[int]:
    """Ids of a text, without special tokens, as the library gives them for it whole."""
    def tree(begin: int, end: int) -> list[int]:
        if end - begin <= piece:
            return encoder.encode_ordinary(text[begin:end])
        seam = (begin + end) // 2
        return join(tree(begin, seam), tree(seam, end), begin, seam, end)

    def join(left: list[int], right: list[int], begin: int, seam: int, end: int) -> list[int]:
        low = _last_cut(text, begin, seam)
        after = _CUT.search(text, seam + 1, end)
        high = after.start() if after else end
        keep = len(left) - _ids_in(left, len(text[low:seam].encode()), True)
        skip = _ids_in(right, len(text[seam:high].encode()), False)
        return left[:keep] + encoder.encode_ordinary(text[low:high]) + right[skip:]

    def _ids_in(ids: list[int], size: int, backwards: bool) -> int:
        """How many ids at one end hold ``size`` bytes."""
        n = 0
        while size > 0:
            n += 1
            size -= len(encoder.decode_single_token_bytes(ids[-n] if backwards else ids[n - 1]))
        return n

    return tree(0, len(text)) if text else []


def decode(ids: np.ndarray, encoder: tiktoken.Encoding, piece: int = PIECE) -> bytes:
    """Bytes of a list of ids, joined up a tree."""
    if len(ids) <= piece:
        return encoder.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(ids[:half], encoder, piece) + decode(ids[half:], encoder, piece)


def _encode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in small_batches(batches):
            ids = [np.array(encode(t, encoder), dtype=np.int32) for t in texts_of(batch)]
            offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), lists], ["doc", "ids"])
    return run


def _decode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in batches:
            lists = batch.column("ids")
            flat, at = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().fill_null(0)))
            texts = [decode(flat[a:b], encoder) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), lists, pa.array(texts, pa.binary())],
                                             ["doc", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids``, an array of the token ids of ``text``.

    ``path`` is a file of byte sequences and their ranks.  Special tokens have no
    meaning in a text.  A null or empty text has no ids.  An input column
    ``ids`` is replaced.
    """
    rows = packed(docs, text=F.col("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return unpacked(rows.mapInArrow(_encode(path), f"doc {kind}, ids array<int>"), docs.columns, ids="ids")


def decode_ids(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the array ``ids`` stands for.

    Null or empty ``ids`` give empty bytes.
    """
    held = packed(rows, ids=F.col("ids"))
    kind = held.schema["doc"].dataType.simpleString()
    done = held.mapInArrow(_decode(path), f"doc {kind}, ids array<int>, decoded binary")
    return unpacked(done, rows.columns, decoded="decoded")


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = encode_texts(documents(spark, folder).select("doc_id", "text"), path).select("doc_id", "ids")
    return decode_ids(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
