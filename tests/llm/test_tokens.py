"""Token counts and packing equal what the tokenizer library gives."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regfin.llm import packing, token_counts
from regfin.llm.texts import read_documents
from regfin.llm.tokenizing import TokenCounter, TokenIds
from tests.llm.rows import ODD_TEXTS, documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_of(path):
    with open(path, encoding="utf-8") as f:
        return f.read()


COUNTER, IDS = TokenCounter(text_of(BYTES)), TokenIds(text_of(WORDS))
PLAIN = {p: Tokenizer.from_file(p) for p in (BYTES, WORDS)}
TEXT = st.text(st.one_of(st.sampled_from(" \n\t'saé.,!ΣσΑ½²́ \u0085 \x1c1İ"), st.characters(codec="utf-8")), max_size=40)


@settings(max_examples=1500, deadline=None)
@given(TEXT)
def test_look_ups_equal_the_library(text):
    assert COUNTER.count([text]) == [len(PLAIN[BYTES].encode(text, add_special_tokens=False).ids)]
    assert np.frombuffer(IDS.ids([text])[0], "<u4").tolist() == PLAIN[WORDS].encode(text, add_special_tokens=False).ids


def test_long_text_in_parts():
    text = ("some  words\n here, " * 120_000)
    assert COUNTER.count([text, "a"]) == [len(PLAIN[BYTES].encode(text, add_special_tokens=False).ids), 1]


def test_counts_of_odd_and_real_texts(spark, odd):
    for docs in (documents(spark, ODD_TEXTS), read_documents(spark, odd).limit(150)):
        docs = docs.cache()
        found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, BYTES, limit=100).collect()}
        for r in docs.collect():
            text = r["text"] or ""
            n = len(PLAIN[BYTES].encode(text, add_special_tokens=False).ids)
            assert tuple(found[r["doc_id"]]) == (r["doc_id"], len(text.encode()), n, n > 100)


@pytest.mark.parametrize("keep_ids", [False, True])
def test_packing_places_every_piece_once(spark, keep_ids):
    docs = documents(spark, [*ODD_TEXTS, *("a b c " * (i % 40) for i in range(300))]).cache()
    rows = packing.pack_documents(docs, WORDS, max_tokens=64, keep_ids=keep_ids).collect()
    expected = {}
    for r in docs.collect():
        ids = [*PLAIN[WORDS].encode(r["text"] or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), 64)):
            expected[r["doc_id"], k] = (start, ids[start:start + 64])
    assert len(rows) == len(expected)
    places = {}
    for r in rows:
        start, ids = expected[r["doc_id"], r["piece"]]
        assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert not keep_ids or r["ids"] == ids
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.02 * sum(r["length"] for r in rows) / 64 + 2


def test_plan_is_complete_and_tight():
    rng = random.Random(1)
    for size in (10, 64, 500):
        for _ in range(60):
            counts = {rng.randint(1, size): rng.randint(1, 30) for _ in range(rng.randint(1, 40))}
            rooms, placed = {}, {}
            for length, first, many, sequence, offset in packing.plan_sequences(counts, size):
                placed.setdefault(length, set()).update(range(first, first + many))
                for k in range(many):
                    rooms.setdefault(sequence + k, []).append((offset, length))
            assert placed == {n: set(range(c)) for n, c in counts.items()}
            for held in rooms.values():
                held.sort()
                assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
                assert sum(n for _, n in held) <= size


def test_empty_table(spark):
    none = documents(spark, ["a"]).where("false")
    assert token_counts.count_tokens(none, BYTES).count() == 0
    assert packing.pack_documents(none, WORDS).count() == 0
