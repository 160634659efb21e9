"""Token columns: encode texts to ids, decode ids to texts, and cut documents into pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from barwatch.llm.bpe import Encoder

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
BATCH_ROWS = 500


def vocabulary_text(path: str | None = None) -> str:
    """The JSON text of a vocabulary file (under 2 MB), read once on the driver and sent with the tasks.

    ``path`` names the file; by default it is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, vocabulary: str) -> Column:
    """The token ids of each text as little-endian unsigned 32-bit integers in a binary column.

    A null text counts as empty and has no ids. Special tokens that stand in a text get their ids.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pd.Series(list(encoder.encode(texts.tolist())), dtype=object)

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The tokens behind binary ids as text, joined by spaces; null ids count as none."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for packed in batches:
            yield pd.Series([encoder.decode(x or b"") for x in packed], dtype=object)

    return texts(ids)


def round_trip(texts: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` and ``decoded``, the text they are read back as, to a table with ``text``.

    Both come from one Python process per task and in small batches, so memory doesn't grow with texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids = list(encoder.encode(part["text"].to_pylist()))
                decoded = pa.array([encoder.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), decoded], [*part.schema.names, "ids", "decoded"])

    return texts.mapInArrow(run, StructType([*texts.schema, StructField("ids", BinaryType()), StructField("decoded", StringType())]))


def encoded_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256. Other columns are left out, repeated rows
    stay, and a null text counts as empty.
    """
    return round_trip(documents.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def cut(ids: bytes, limit: int) -> list[bytes]:
    """A document's ids and the end mark, in pieces of at most ``limit`` tokens."""
    ids += np.uint32(END_OF_DOCUMENT).astype("<u4").tobytes()
    return [ids[i : i + 4 * limit] for i in range(0, len(ids), 4 * limit)]


def pieces(documents: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids.

    Only documents longer than ``limit`` are cut. ``start`` counts the document's ids before the piece.
    """

    @F.pandas_udf("array<binary>")
    def cuts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pd.Series([cut(ids, limit) for ids in encoder.encode(texts.tolist())], dtype=object)

    cutted = documents.select("doc_id", F.posexplode(cuts(F.col("text"))).alias("piece", "ids"))
    return cutted.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * limit).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"),
        "ids",
    )
