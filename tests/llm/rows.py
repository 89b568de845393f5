"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Odd texts that any job must survive.
ODD_TEXTS = (None, "", " ", "\n", "\n\n a\n", "x", "é", "Ünïcode wörds, ΑΣ ΟΔΟΣ", "don't we'll\tgo  there \n now", "a\x1cb c\x1fd",
             "tail <|endoftext|>  <|endoftext|> x", "日本語のテキスト と 😀😀 emoji", "12345 678,9", "word² ½x", "क़ख़ nuqta",
             "á combining ́x", " nbsp gap wide", "x" * 5000, "word " * 3000, "\r\n\x0b\x0c mixed \r\n")


def documents(spark: SparkSession, texts, first: int = 0, parts: int = 3) -> DataFrame:
    """A documents table with columns that jobs do not know and that clash with names they use."""
    rows = [(first + i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), 1.5, "x", i) for i, t in enumerate(texts)]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, score double, sequence_id string, size int")
    return spark.createDataFrame(rows, schema).repartition(parts)


def sentence(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
