"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Letters are folded to lower case and everything else to spaces. Runs of one to three characters are
hashed into buckets. A text's features are the shares of its n-grams times their inverse document
frequency, which is counted over all training texts. The weights are trained with
follow-the-regularised-leader and elastic-net penalties on a bounded sample of labelled texts, and the
scores are calibrated by a temperature on a part of the sample that the training didn't see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 15
BUCKETS = 1 << BITS
SCALE = 30.0  # n-gram shares are small; this brings features near one
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"
PAD = "  "
BLOCK_CHARS = 2_000_000


@cache
def folding() -> np.ndarray:
    """For each code point: its lower-case letter, or a space if it's no letter."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)), np.uint32, 0x110000)


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded size."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The buckets of the 1-, 2- and 3-grams at each position, where each text starts, and if it has letters."""
    padded = [PAD + t for t in texts]
    starts = np.cumsum([0, *map(len, padded)])
    points = np.frombuffer(("".join(padded) + PAD).encode("utf-32-le", "surrogatepass"), "<u4")
    c = folding()[points]
    letters = np.add.reduceat((c[:-2] != 32).astype(np.int64), starts[:-1]) > 0
    one = c * np.uint32(2654435761)
    two = one[:-1] ^ (c[1:] * np.uint32(2246822519) + np.uint32(374761393))
    three = (two[:-1] * np.uint32(668265263)) ^ (c[2:] * np.uint32(3266489917))
    shift, n = np.uint32(32 - BITS), starts[-1]
    mixed = [(x[:n] * np.uint32(2654435769)) >> shift for x in (one, two, three)]
    return mixed, starts, letters


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for block in blocks(batch["text"].tolist()):
                mixed, starts, _ = grams(block)
                for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                    seen = np.zeros(BUCKETS, bool)
                    for x in mixed:
                        seen[x[a:b]] = True
                    total += seen
                n += len(block)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(used, -1), "n": np.append(total[used], n)})

    rows = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(rows["bucket"], rows["n"], strict=True))
    total = int(found.pop(-1, 0))
    out = np.zeros(BUCKETS)
    out[list(found)] = list(found.values())
    return out, total


def learn(rows: pd.DataFrame, languages: list[str], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5, l1: float = 0.01, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights (bucket x language), biases and temperature from texts with their languages, in row order."""
    k = len(languages)
    target = np.array([languages.index(x) for x in rows["lang"]])
    examples = []
    for text in rows["text"]:
        mixed, starts, _ = grams([text])
        counts = np.bincount(np.concatenate(mixed), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        examples.append((np.append(used, BUCKETS), np.append(counts[used] * idf[used] * (SCALE / (3 * starts[-1])), 1.0)))
    z, n = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))
    one_l1, one_l2 = np.full((BUCKETS + 1, 1), l1), np.full((BUCKETS + 1, 1), l2)
    one_l1[-1] = one_l2[-1] = 0  # the bias has no penalty

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - one_l1[at], 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / alpha + one_l2[at])

    held = np.arange(len(rows)) % 5 == 4
    for _ in range(epochs):
        for i in np.flatnonzero(~held):
            at, x = examples[i]
            w = weights(at)
            p = softmax(x @ w)
            p[target[i]] -= 1
            g = x[:, None] * p
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    w = weights(slice(None))
    scores, right = np.array([x @ w[at] for (at, x), h in zip(examples, held, strict=True) if h]).reshape(-1, k), target[held]
    loss = lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(right)), right], 1e-12)).sum()
    temperature = min(np.geomspace(0.05, 20, 61), key=loss) if len(right) else 1.0
    return w[:-1], w[-1], float(temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # what each n-gram of a bucket adds to each language's score
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability; unknown with 0 if there's no letter."""
        names, sure = [], []
        for block in blocks([t or "" for t in texts]):
            mixed, starts, letters = grams(block)
            sums = np.stack([np.add.reduceat(sum(column[x] for x in mixed), starts[:-1], dtype=np.float64) for column in self.table], 1) if self.languages else np.zeros((len(block), 1))
            p = softmax((sums / np.diff(starts)[:, None] + self.bias) / self.temperature)
            letters &= bool(self.languages)
            names += [self.languages[i] if ok else UNKNOWN for i, ok in zip(p.argmax(1), letters, strict=True)]
            sure.append(np.where(letters, p.max(1), 0.0))
        return names, np.concatenate([np.zeros(0), *sure])


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of (doc_id, text, lang) that have both a text and a language.

    Document frequencies cover all of them. The weights are fitted in one task to about
    ``per_language`` texts of each language, chosen by a hash of doc_id. Without labelled rows the model
    knows no language.
    """
    labelled = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(1), 1.0)
    languages = sorted(sizes)
    df, total = document_frequencies(labelled.select("text"))
    idf = 1 + np.log((1 + total) / (1 + df))
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.withColumn("order", order).where(F.col("order") < shares[F.col("lang")])

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        w, bias, temperature = learn(rows.sort_values(["order", "doc_id"]), languages, idf)
        return pd.DataFrame({"weights": [w.astype("<f8").tobytes()], "bias": [bias.tolist()], "temperature": [temperature]})

    fitted = sample.groupBy(F.lit("all")).applyInPandas(train, "weights binary, bias array<double>, temperature double").collect()
    if not fitted:  # tiny tables, of which the hash chose no row
        fitted = labelled.withColumn("order", order).groupBy(F.lit("all")).applyInPandas(train, "weights binary, bias array<double>, temperature double").collect()
    w = np.frombuffer(fitted[0]["weights"], "<f8").reshape(BUCKETS, len(languages))
    table = (w * idf[:, None] * (SCALE / 3)).T.astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(table), np.array(fitted[0]["bias"]), fitted[0]["temperature"])


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, score = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": score})

    return predict(text)


def identified_documents(documents: DataFrame) -> DataFrame:
    """The predicted language of every whole text, learned from three quarters of the documents.

    Columns: doc_id, held_out, lang_pred, score. Rows whose crc32(doc_id) leaves 2 when divided by 4 are
    held out of the learning. A null text, or one without letters, is ``und`` with score 0.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
