"""Spelling variants: frequent words and the misspellings that stand near them.

Words one edit apart are found by composing automata: the minimised acceptor of
the vocabulary, a transducer that makes one edit, and the acceptor again. Every
path through the three is a pair of near words. The vocabulary is dealt by the
state its acceptor is in after half a word, or before the last half for the
acceptor read backwards: one edit leaves one of the halves as it is, so each
pair meets in one of these parts, and no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.llm.texts import read_documents
from regfin.session import staged

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NEAR = "word string, n_near long, near_n long, near string"


class Acceptor:
    """The smallest automaton that accepts some words of equal length.

    A state is a tuple of arcs (letter, next state, words before this arc);
    equal states are one object. Summing the last numbers along a path gives the
    accepted word's place among the sorted words.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        known: dict[tuple, tuple[tuple, int]] = {}
        path: list[list[tuple]] = [[]]  # arcs that are complete, for every state of the last word
        sizes = [0]

        def close(depth: int, last: str) -> None:
            while len(path) > depth + 1:
                arcs, n = tuple(path.pop()), max(sizes.pop(), 1)
                state, n = known.setdefault(tuple((c, id(s), k) for c, s, k in arcs), (arcs, n))
                path[-1].append((last[len(path) - 1], state, sizes[-1]))
                sizes[-1] += n

        before = ""
        for word in self.words:
            shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            close(shared, before)
            path.extend([] for _ in word[shared:])
            sizes.extend(0 for _ in word[shared:])
            before = word
        close(0, before)
        self.start = tuple(path[0])
        self.states = known  # keeps the states alive, as their ids tell them apart


def common_words(a: tuple, i: int, b: tuple, j: int) -> Iterator[tuple[int, int]]:
    """Places of the words that two states both lead to."""
    open_pairs = [(a, i, b, j)]
    while open_pairs:
        a, i, b, j = open_pairs.pop()
        if not a and not b:
            yield i, j
        arcs = {c: (s, k) for c, s, k in b} if len(b) > 1 else None
        for c, s, k in a:
            if arcs is None:
                if b and b[0][0] == c:
                    open_pairs.append((s, i + k, b[0][1], j + b[0][2]))
            elif c in arcs:
                open_pairs.append((s, i + k, arcs[c][0], j + arcs[c][1]))


def one_replaced(words: Acceptor) -> Iterator[tuple[int, int]]:
    """Places of all pairs of words that differ in one letter."""
    open_states = [(words.start, 0)]
    while open_states:
        state, i = open_states.pop()
        for at, (_, s, k) in enumerate(state):
            open_states.append((s, i + k))
            for _, other, m in state[at + 1:]:
                yield from common_words(s, i + k, other, i + m)


def one_inserted(short: Acceptor, long: Acceptor) -> Iterator[tuple[int, int]]:
    """Places of all pairs where the longer word has one letter more. Of the
    places where it may stand, in a run of equal letters, the last is taken."""
    open_pairs = [(short.start, 0, long.start, 0)]
    while open_pairs:
        a, i, b, j = open_pairs.pop()
        arcs = {c: (s, k) for c, s, k in a}
        for c, s, k in b:
            if not a:
                yield i, j + k
            for d, t, m in s:
                if d in arcs and d != c:
                    yield from common_words(arcs[d][0], i + arcs[d][1], t, j + k + m)
            if c in arcs:
                open_pairs.append((arcs[c][0], i + arcs[c][1], s, j + k))


def near_words(rows: list[tuple[str, int]], length: int, backwards: bool) -> Iterator[tuple[str, int, int, str]]:
    """For words of ``length`` letters and one more that share half of their
    letters: per word its near words' number, the largest n among them, and
    the first word with that n. ``backwards`` leaves out what the parts by the
    first half find."""
    counts, half = dict(rows), length // 2
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    short, long = (Acceptor([turn(w) for w, _ in rows if len(w) == n]) for n in (length, length + 1))
    found: dict[str, tuple[int, int, str]] = {}
    same = ((short.words[i], short.words[j]) for i, j in one_replaced(short)) if short.words else ()
    longer = ((short.words[i], long.words[j]) for i, j in one_inserted(short, long)) if short.words and long.words else ()
    for pairs in (same, longer):
        for a, b in pairs:
            a, b = turn(a), turn(b)
            if backwards and a[:half] == b[:half]:
                continue
            for word, near in ((a, b), (b, a)):
                many, best, name = found.get(word, (0, 0, ""))
                best, name = min((best, name), (-counts[near], near))
                found[word] = (many + 1, best, name)
    for word, (many, best, name) in found.items():
        yield word, many, -best, name


def near_in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every part; the rows of a part follow each other."""
    rows = ((row["part"], row["word"], row["n"]) for batch in batches for row in batch.to_pylist())
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), (), ()]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n_near", "near_n", "near"])

    for part, members in groupby(rows, key=lambda r: r[0]):
        words = [(word, n) for _, word, n in members]
        if len(words) > 1:
            found.extend(near_words(words, part["length"], part["backwards"]))
        if len(found) > 10_000:
            yield batch()
            found.clear()
    yield batch()


def near_counts(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Per word with near words in ``vocabulary(word, n)``: how many
    (n_near), and the most frequent (near, near_n)."""
    size = F.length("word")

    def part(length: Column, backwards: bool) -> Column:
        half = F.floor(length / 2).cast("int")
        piece = F.right("word", length - half) if backwards else F.left("word", half)
        return F.struct(length.alias("length"), F.lit(backwards).alias("backwards"), piece.alias("piece"))

    # A word meets those of its own length and shorter ones under the shorter length.
    parts = F.array(*[part(n, b) for n in (size, size - 1) for b in (False, True)])
    dealt = vocabulary.select(F.explode(parts).alias("part"), "word", "n").where(F.col("part.length") >= min_length)
    near = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(near_in_parts, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.n")).alias("near_n"), F.col("b.word").alias("near"))


def count_words(docs: DataFrame, min_length: int, min_count: int, typo_rate: int | None) -> DataFrame:
    """Frequent words (word, n): runs of Latin letters, A-Z in lower case. With
    ``typo_rate`` k, one of k runs of a document loses a letter, both chosen by
    a checksum, which makes misspellings whose right form is known."""
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(rf"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))).alias("word"))
    if typo_rate:
        h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        at = (h % F.length("word")).cast("int")
        shorter = F.concat(F.left("word", at), F.substr("word", at + 2))
        runs = runs.select(F.when(h % typo_rate == 0, shorter).otherwise(F.col("word")).alias("word"))
    return runs.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def group_spellings(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                    typo_rate: int | None = None) -> DataFrame:
    """Group the words of all texts with the spelling they are variants of.

    Words have at least ``min_length`` letters and ``min_count`` occurrences n.
    Two are near if one letter is inserted, deleted or replaced. A word's form
    is its most frequent near word (ties: first in code-point order) if that is
    at least ``ratio`` times as frequent; root is the last of the forms that
    follow from it. Returns word, n, n_near, form, form_n, root. NULL and empty
    texts have no words, repeated rows count again, an empty table gives no
    rows, other columns are ignored.
    """
    vocabulary = staged(count_words(docs, min_length, min_count, typo_rate), "words")
    near = vocabulary.join(near_counts(vocabulary, min_length), "word", "left")
    is_form = F.col("near_n") >= F.col("n") * ratio
    words = staged(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
                               F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    # Forms grow more frequent by ``ratio`` each time, so a few turns, each twice as far, reach the last.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = staged(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.isnotnull("onward").alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling groups of all words, with one run in 199 misspelt on purpose."""
    return group_spellings(read_documents(spark, root), typo_rate=199)
