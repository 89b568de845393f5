"""Token counts of documents, for sizing a training run before encoding it."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from regfin.llm.texts import id_and_text, read_documents, slices
from regfin.llm.tokenizing import TokenCounter, loaded

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    Only lengths leave the workers. Texts are encoded in batches of about
    equal size, very long ones in parts cut where no token can cross. One row
    per input row, repeated rows included; a NULL text counts as empty (0
    tokens); other columns are ignored. ``tokenizer_file`` is read here and
    sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(TokenCounter, definition.value)
        for part in slices(batches):
            texts = part.column("text")
            n = counter.count(texts.to_pylist())
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": pa.array(n, pa.int64()), "over_limit": pa.array([x > limit for x in n], pa.bool_())})

    return id_and_text(docs).mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE token counts of all documents."""
    return count_tokens(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
