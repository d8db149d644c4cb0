"""Token ids of whole texts with the ``tokenizers`` library, word by word.

Byte-level and word-level BPE never let a token reach from a visible character
into the white space after it.  A text can therefore be cut there into units,
each white space with the visible characters behind it, and the ids of the text are
the ids of its units.  Most units are repeats, so each worker keeps the answers
for the units it has seen.

Of the others most are plain words.  Where a tokenizer splits those as expected,
they go straight to its model, which skips a part of the library's work on them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from struct import pack

import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm.words import release_memory

#: Units of a generation; a worker remembers two of them.
REMEMBERED = 250_000
#: Python counts these as white space, the library does not: texts with them go to it whole.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_UNIT = re.compile(r"\s*\S+|\s+")
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?*#$"
#: A line break, a word with the space before it, and the marks behind it: each is split off by itself.
_PLAIN = re.compile(f"(\\n?)( ?[{_LETTERS}]+)([{_MARKS}]*)")
_PLAIN_SIGN = re.compile(f"[ \\n{_LETTERS}{_MARKS}]")
_SAMPLES = ["word", " word", " Wörter", "\nÀ", "\n word.", " it,", " end.***", " s!?", " naïveté;:", " ABC#$"]
_WORKER: dict[tuple, UnitReader] = {}


class UnitReader(dict):
    """Maps units of texts to an answer drawn from their ids.

    ``answer`` turns the ids of a unit into what is remembered, for example
    their number or their bytes.  When a generation is full, a new one begins and the
    one before the last goes; units that are used again move on into the new one.
    """

    def __init__(self, path: str, answer: Callable[[list[int]], object]):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.library = Tokenizer.from_file(path)
        self.answer = answer
        self.older: dict[str, object] = {}
        self.remembered = REMEMBERED
        self.model = self.library.model
        self.signs = self._plain_signs()

    def _plain_signs(self) -> dict[int, str]:
        """What the model reads for each sign of a plain word; empty if plain words need the whole library."""
        added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        normal, split = self.library.normalizer, self.library.pre_tokenizer
        if split is None or any(all(map(_PLAIN_SIGN.fullmatch, content)) for content in added):
            return {}
        signs = {}
        for sign in filter(_PLAIN_SIGN.fullmatch, map(chr, range(256))):
            pieces = split.pre_tokenize_str(normal.normalize_str(sign) if normal else sign)
            signs[ord(sign)] = "".join(piece for piece, _ in pieces)
        self.signs = signs
        return signs if all(self._ids(unit) == self._library_ids(unit) for unit in _SAMPLES) else {}

    def _library_ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _ids(self, unit: str) -> list[int]:
        plain = _PLAIN.fullmatch(unit) if self.signs else None
        if plain is None:
            return self._library_ids(unit)
        pieces = [piece.translate(self.signs) for piece in plain.groups() if piece]
        return [token.id for piece in pieces if piece for token in self.model.tokenize(piece)]

    def __missing__(self, key: str) -> object:
        """The answer for a word after a space or line break, or for a whole unit that ends with an added space."""
        found = self.older.pop(key, None)
        if found is None:
            if key[-1:] == " ":
                unit = key[:-1]
            else:
                word = key.removeprefix("\n")
                if word.split() != [word]:
                    return None
                unit = key if key[0] == "\n" else " " + key
            found = self.answer(self._ids(unit))
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found

    @staticmethod
    def odd(text: str) -> bool:
        """Whether a text has to go to the library whole."""
        return _ODD_SPACE.search(text) is not None

    def units(self, text: str) -> list[object]:
        """Answers for the units of a text, in order."""
        if not (text[-1:].isspace() or "  " in text or "\n\n" in text):
            # where single spaces and line breaks part the words, a plain split finds the units
            first, *words = text.replace("\n", " \n").split(" ")
            answers = [self[first + " "] if first.split() == [first] else None] if first else []
            answers += map(self.__getitem__, words)
            if None not in answers:
                return answers
        if self.odd(text):
            return [self.answer(self.library.encode(text, add_special_tokens=False).ids)]
        return [self[unit + " "] for unit in _UNIT.findall(text)]


def reader(path: str, answer: Callable[[list[int]], object], remembered: int = REMEMBERED) -> UnitReader:
    """The reader of this worker process for a tokenizer file, with generations of ``remembered`` units."""
    key = (path, answer.__qualname__)
    if key not in _WORKER:
        _WORKER[key] = UnitReader(path, answer)
    _WORKER[key].remembered = remembered
    return _WORKER[key]


def forget() -> None:
    """Give back the memory of all units that this worker process remembers.

    Workers outlive their tasks, so a stage that needs no tokens would otherwise share
    its executor with what an earlier stage has learnt.
    """
    for units in _WORKER.values():
        units.clear()
        units.older.clear()
    release_memory()


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [t or "" for t in batch.column(column).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
