"""Exact token ids and counts by looking up whole words.

A byte-pair tokenizer first splits a text into words and encodes each one on
its own, so a word's tokens do not depend on its neighbours. Encoding every
distinct word once and looking up the rest gives the library's own result at
a fraction of its cost. The lookups hold for tokenizers that split at white
space; texts with characters that Python and the tokenizer see differently,
or with special strings, are encoded whole by the library.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Python treats these as white space, tokenizers do not.
ODD_SPACES = "\x1c\x1d\x1e\x1f"
#: A word with the blank before it, or a run of white space without the blank of the next word.
WORD_WITH_BLANK = re.compile(r" ?\S+|\s+(?!\S)|\s+")
WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([.,;:!?|]*)")
SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
#: Remembered words per worker, some 100 MB; a full memory is emptied.
MAX_WORDS = 600_000
#: Words with their punctuation and capitals; these are cheap to put together again.
MAX_FORMS = 250_000
LONG_WORD = 200
PART_CHARS = 1 << 20

_LOADED: dict[tuple, object] = {}


def byte_batches(texts: Iterable[str], max_bytes: int = 256 << 10) -> Iterator[list[str]]:
    """Group texts into lists of about equal size in characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text) + 16
        if size >= max_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text before single blanks between words; the tokens of the
    parts are those of the text."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class _Words:
    most = MAX_WORDS

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = tuple(t["content"] for t in json.loads(definition).get("added_tokens") or ())
        self.known: dict[str, object] = {}

    def encode(self, texts: Iterable[str]):
        for group in byte_batches(texts):
            yield from self.tokenizer.encode_batch_fast(group, add_special_tokens=False)

    def whole(self, text: str) -> bool:
        return any(x in text for x in ODD_SPACES) or any(x in text for x in self.special)

    def tidy(self, new: Iterable[str]) -> None:
        """Forget very long words, and everything when the memory is full."""
        for word in new:
            if len(word) > LONG_WORD:
                self.known.pop(word, None)
        if len(self.known) > self.most:
            self.known.clear()


class TokenCounter(_Words):
    """Numbers of tokens of whole texts."""

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not spec.get("normalizer")
                        and not split.get("add_prefix_space"))

    def count(self, texts: list[str]) -> list[int]:
        totals = [0] * len(texts)
        whole = [i for i, text in enumerate(texts) if not self.by_word or self.whole(text)]
        for i, found in zip(whole, self.encode(texts[i] for i in whole), strict=True):
            totals[i] = len(found)
        skip = set(whole)
        for i, text in enumerate(texts):
            if i not in skip and len(text) > PART_CHARS:
                totals[i] = sum(chain.from_iterable(self._look_up([part]) for part in safe_parts(text)))
                skip.add(i)
        rest = [i for i in range(len(texts)) if i not in skip]
        for i, n in zip(rest, self._look_up([texts[i] for i in rest]), strict=True):
            totals[i] = n
        return totals

    def _look_up(self, texts: list[str]) -> list[int]:
        words = [WORD_WITH_BLANK.findall(text) for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        self.known.update(zip(new, map(len, self.encode(new)), strict=True))
        totals = [sum(map(self.known.__getitem__, found)) for found in words]
        self.tidy(new)
        return totals


class TokenIds(_Words):
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers, for
    tokenizers that drop white space and mark the ends of words."""

    most = MAX_FORMS

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        mark = spec["model"].get("end_of_word_suffix")
        steps = (spec.get("normalizer") or {}).get("normalizers") or []
        self.lower = any(s.get("type") == "Lowercase" for s in steps)
        self.by_word = bool(mark) and any(s.get("type") == "Split" and s.get("invert") for s in
                                          (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [])
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        if self.by_word:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True
        self.pieces: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        whole = [i for i, text in enumerate(texts) if not self.by_word or self.whole(text)]
        for i, found in zip(whole, self.encode(texts[i] for i in whole), strict=True):
            out[i] = np.array(found.ids, "<u4").tobytes()
        skip = set(whole)
        rest = [i for i in range(len(texts)) if i not in skip]
        words = [texts[i].split() for i in rest]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        self._learn(new)
        for i, found in zip(rest, words, strict=True):
            out[i] = b"".join(map(self.known.__getitem__, found))
        self.tidy(new)
        return out

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of new words, built from their letters and the
        punctuation behind them where a word is that simple."""
        parts = {}
        for word in new:
            simple = WORD_AND_MARKS.fullmatch(word)
            if simple and simple[1].isalpha():
                letters = simple[1].lower() if self.lower and "Σ" not in word else simple[1]
                parts[word] = (letters, simple[2]) if simple[2] else (letters,)
            else:
                parts[word] = (word,)
        missing = list({p for found in parts.values() for p in found}.difference(self.pieces))
        letters = [p for p in missing if p.isalpha() and len(p) <= LONG_WORD]
        for group in byte_batches(letters, 8 << 10):
            self._encode_joined(group)
        others = [p for p in missing if p not in self.pieces]
        for piece, found in zip(others, self.encode(others), strict=True):
            self.pieces[piece] = np.array(found.ids, "<u4").tobytes()
        get = self.pieces.__getitem__
        for word, found in parts.items():
            self.known[word] = get(found[0]) if len(found) == 1 else get(found[0]) + get(found[1])
        for piece in others:
            if len(piece) > LONG_WORD:
                del self.pieces[piece]
        if len(self.pieces) > MAX_WORDS:
            self.pieces.clear()

    def _encode_joined(self, words: list[str]) -> None:
        """Encode many words as one text and cut the ids at the ends of words;
        if the ends are not one for each word, leave the words to be encoded singly."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words) or ends[-1] != len(ids):
            return
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist(), strict=True):
            self.pieces[word] = raw[start:end]
            start = end


def loaded(kind: type, definition: str):
    """One encoder per worker process and tokenizer, kept between tasks."""
    key = (kind, hashlib.sha256(definition.encode()).digest())
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = kind(definition)
    return _LOADED[key]
