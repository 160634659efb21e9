"""Jobs of the form ``job(spark, root) -> DataFrame`` over the stored text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.llm import byte_bpe, codes, language, lines, overlap, packing, pages, secrets, tokens, vectors
from barwatch.session import checkpoint_root
from barwatch.sources.tables import read_table


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and return digests of both."""
    return tokens.encoded_documents(read_table(spark, root, "documents"), tokens.vocabulary_text())


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model learned from a part of the documents."""
    return language.identified_documents(read_table(spark, root, "documents"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find passwords, keys and tokens in every document."""
    return secrets.scanned_documents(read_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents' tokens into as few training sequences of 4096 tokens as best fit finds.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return packing.packed_documents(read_table(spark, root, "documents"), tokens.vocabulary_text())


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every stored web page."""
    return pages.extracted_pages(read_table(spark, root, "pages"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find groups of documents whose four-word shingles overlap by 85 percent or more.

    Columns: doc_id, n_shingles, component_id.
    """
    checkpoint_root(spark)
    return overlap.components(read_table(spark, root, "documents"), words=4, percent=85)


def link_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link stored embeddings of cosine 0.95 or more and name the groups they form.

    Columns: vec_id, n_links, component_id, kept.
    """
    checkpoint_root(spark)
    return vectors.near_duplicates(read_table(spark, root, "embeddings"))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that repeat an earlier line of the corpus up to small edits.

    Columns: those of documents with the remaining text, n_lines and n_dropped.
    """
    checkpoint_root(spark)
    return lines.deduplicated(read_table(spark, root, "documents"))


def encode_documents_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by byte-level byte-pair encoding, decode it again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    return byte_bpe.encoded_documents(read_table(spark, root, "documents"), byte_bpe.rank_text())


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Train codebooks for the parts of all stored embeddings and give each embedding its code.

    Columns: vec_id, code, error, label_error, codebooks_sha256.
    """
    return codes.compressed_vectors(read_table(spark, root, "embeddings"))
