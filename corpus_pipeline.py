"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.llm import language, lines, overlap, packing, secrets, tokens
from barwatch.session import checkpoint_root, new_run_dir
from barwatch.sources.tables import read_table

# Below this probability a text is taken to be in none of the known languages.
LEAST_SCORE = 0.35


def one_of_each_id(docs: DataFrame) -> DataFrame:
    """One row per doc_id: where an id is repeated, the one whose text sorts last, so never a null one before a text.

    Repeats are looked for in the ids alone. Only if there are any, the texts are dealt anew, and stored once.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    last = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct("text", *rest)).alias("_row"))
    path = new_run_dir(docs.sparkSession, "corpus")
    docs.join(repeated, "doc_id", "left_anti").unionByName(last.select("doc_id", "_row.*")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters go.

    If no document has a label, no language is known, and all documents with letters stay. Of rows that repeat
    a doc_id one stays, as the later stages tell documents apart by it.
    """
    docs = one_of_each_id(docs)
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.language(F.col("text"), model))
    return found.where((F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)).drop("_found")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those with nothing left go."""
    left = lines.deduplicated(docs)
    return left.where((F.col("n_dropped") == 0) | (F.trim("text") != "")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 percent of its five-word shingles."""
    checkpoint_root(spark)
    groups = overlap.components(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of the documents' tokens."""
    return packing.packed_documents(docs, tokens.vocabulary_text())


STAGES = [
    ("language", known_languages),
    ("lines", new_lines),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the stored documents. Each stage's result is written and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
