"""A worker's memory of words never changes their ids."""

import random

import pytest

from ledgerlens.llm.tokenizing import UnitReader, id_bytes, reader, tokenizer_file


@pytest.mark.parametrize("remembered", [1, 3, 50])
def test_ids_do_not_depend_on_what_is_remembered(remembered):
    draw = random.Random(remembered)
    words = ["one", "Two,", "über", "3.14", " x", "a" * 90, "\n\n", "end."]
    path = tokenizer_file("word_bpe_49k.json")
    for _ in range(40):
        text = " ".join(draw.choices(words, k=draw.randrange(12)))
        units = reader(path, id_bytes, remembered)
        assert b"".join(units.units(text)) == id_bytes(units.library.encode(text, add_special_tokens=False).ids)
        assert len(units) <= remembered and len(units.older) <= remembered


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_short_ways_give_the_ids_of_the_library(name):
    """Made-up texts with every kind of white space, marks and letters side by side."""
    draw = random.Random(7)
    signs = ["one", "Wörter", "İ", "ß", "e\u0301", "中文。", "12", "a.b", "don't", "'s", "end.***", "<|endoftext|>",
             "\n", "\t", "\r\n", "\u3000", "\xa0", "\x1c", "\x85"] + [" "] * 8
    units = reader(tokenizer_file(name), id_bytes)
    for _ in range(5000):
        text = "".join(draw.choices(signs, k=draw.randrange(10)))
        assert b"".join(units.units(text)) == id_bytes(units.library.encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_skip_most_of_the_library(name, monkeypatch):
    units = UnitReader(tokenizer_file(name), id_bytes)
    want = id_bytes(units.library.encode("Über sieben\nBrücken, gehen!", add_special_tokens=False).ids)
    monkeypatch.setattr(units, "library", None)
    assert b"".join(units.units("Über sieben\nBrücken, gehen!")) == want
