"""Spelling groups against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from regfin.llm.spelling import Acceptor, group_spellings, near_words
from tests.llm.rows import ODD_TEXTS, documents


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list, typo_rate: int | None, min_length: int = 6, min_count: int = 5) -> dict:
    counts: Counter = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if typo_rate and h % typo_rate == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if differ_by_one(v, w)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (words[w], len(near[w]), form[w], words.get(form[w]), root)
    return out


def result(df) -> dict:
    rows = df.collect()
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("letters", ["ab", "abÀéx"])
def test_acceptor_places_words_in_order(letters):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices(letters, k=7)) for _ in range(200)})
    acceptor = Acceptor(words)
    for place, word in enumerate(words):
        state, at = acceptor.start, 0
        for c in word:
            state, k = next((s, k) for d, s, k in state if d == c)
            at += k
        assert not state and at == place
    full = Acceptor([a + b + c for a in "xyz" for b in "xyz" for c in "xyz"])
    assert len(full.states) == 3, "equal states are shared"


def test_near_words_of_one_part():
    rng = random.Random(5)
    words = sorted({"abc" + "".join(rng.choices("abc", k=rng.choice((3, 4)))) for _ in range(80)})
    found = {w: many for w, many, _, _ in near_words([(w, 5) for w in words], 6, False)}
    pairs = [(a, b) for a in words for b in words if differ_by_one(a, b) and min(len(a), len(b)) == 6]
    assert found == Counter(a for a, _ in pairs)


@pytest.mark.parametrize("typo_rate", [None, 3])
def test_groups_equal_all_pairs(spark, typo_rate):
    rng = random.Random(11)
    words = ["".join(rng.choices("abÉ", k=rng.randint(5, 9))) for _ in range(150)] + ["Company", "compagny", "companny", "COMPANY", "compan"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=60)) for _ in range(300)] + list(ODD_TEXTS) * 5
    texts += ["z" * 4000, "z" * 4001] * 5
    texts += [w for w, n in (("chained", 700), ("chainedd", 90), ("chaineddd", 8)) for _ in range(n)]
    want = expected(texts, typo_rate)
    assert result(group_spellings(documents(spark, texts), typo_rate=typo_rate)) == want
    assert sum(v[1] > 0 for v in want.values()) > 30 and any(v[2] and v[2] != v[4] for v in want.values())


def test_no_words(spark):
    assert result(group_spellings(documents(spark, ["", None, "a b c"]))) == {}
    assert result(group_spellings(documents(spark, ["x"]).limit(0))) == {}
