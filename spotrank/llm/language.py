"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams by language in Spark and turns them into one matrix of log
probabilities, whose size depends only on the number of languages and buckets.  Scoring
broadcasts that matrix and adds up, for each text, the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spotrank.llm.rows import bounded_sample, grouped, small_batches

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
_BLOCK = 1 << 19  # n-grams looked up at a time
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (BUCKETS + 1, languages): log P(n-gram | language); the last row is zero
    priors: np.ndarray  # log P(language)


def ngram_buckets(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, starts): the bucket of each character n-gram of the lower-cased texts, and
    where each text begins.  Places whose n-gram would leave its text have bucket BUCKETS."""
    lowered = [t.lower() for t in texts]
    ends = np.cumsum([len(t) for t in lowered])
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    code = np.full(len(chars), order, np.uint32)
    for k in range(order):
        code = code * np.uint32(0x9E3779B1)
        code[: len(chars) - k] += chars[k:]
    code *= np.uint32(0x85EBCA6B)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0xC2B2AE35)
    buckets = (code >> np.uint32(16)).astype(np.int32)
    for k in range(1, order):
        at = ends - k
        buckets[at[at >= np.concatenate(([0], ends[:-1]))]] = BUCKETS
    return buckets, np.concatenate(([0], ends[:-1]))


def train(rows: DataFrame, sample: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """A model from (doc_id, text, lang) rows; rows without text or language are left out.

    Learns from about ``sample`` rows, picked by a hash of their id.
    """
    labelled = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    picked = bounded_sample(labelled, "doc_id", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                total = sums.setdefault(lang, np.zeros(BUCKETS + 2, np.int64))
                total[BUCKETS + 1] += len(texts)  # the last bucket counts documents
                for order in ORDERS:
                    total[: BUCKETS + 1] += np.bincount(ngram_buckets(texts, order)[0], minlength=BUCKETS + 1)
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found, pa.int32()), pa.array(total[found], pa.int64())],
                ["lang", "bucket", "n"],
            )

    counted = picked.select("text", "lang").mapInArrow(count, "lang string, bucket int, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most languages x buckets rows
    languages = sorted(sums["lang"].unique())
    table = np.zeros((BUCKETS + 2, len(languages)))
    table[sums["bucket"], np.searchsorted(languages, sums["lang"]) if languages else []] = sums["n"]
    docs, table = table[BUCKETS + 1], table[: BUCKETS + 1] + smoothing
    weights = np.log(table / table[:BUCKETS].sum(axis=0))
    weights[BUCKETS] = 0
    return LanguageModel(languages, weights.astype(np.float32), np.log(docs / docs.sum()))


def log_likelihoods(texts: list[str], model: LanguageModel) -> np.ndarray:
    """(texts, languages): log P(text, language), a bounded number of characters at a time."""
    return np.concatenate([_log_likelihoods(group, model) for group in grouped(texts)])


def _log_likelihoods(texts: list[str], model: LanguageModel) -> np.ndarray:
    sums = np.tile(model.priors, (len(texts), 1))
    for order in ORDERS:
        buckets, starts = ngram_buckets(texts, order)
        for a in range(0, len(buckets), _BLOCK):
            block = model.weights[buckets[a : a + _BLOCK]]
            first, last = np.searchsorted(starts, [a, a + len(block) - 1], "right") - 1
            inside = np.unique(np.maximum(starts[first : last + 1], a))
            owners = np.searchsorted(starts, inside, "right") - 1  # texts that begin at one place: only the last has characters
            sums[owners] += np.add.reduceat(block, inside - a, axis=0, dtype=np.float64)
    return sums


def language_of(text: Column, model: LanguageModel, spark) -> Column:
    """struct(lang, score): the likeliest language of a text and its probability.

    ``und`` with score 0 for a null text and one without a letter.
    """
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch]
            langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            lettered = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
            if lettered and model.languages:
                sums = log_likelihoods([texts[i] for i in lettered], model)
                best = sums.max(axis=1)
                scores[lettered] = 1 / np.exp(sums - best[:, None]).sum(axis=1)
                langs[lettered] = np.array(model.languages, object)[sums.argmax(axis=1)]
            yield pd.DataFrame({"lang": langs, "score": scores})

    return predict.asNondeterministic()(text)  # else a filter on the result would run it once more


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score (replacing columns of those names).

    Every row gets a language, repeated rows the same one; an empty table stays empty.
    """
    found = documents.withColumn("score", language_of(F.col("text"), model, documents.sparkSession))
    return found.withColumn("lang_pred", F.col("score.lang")).withColumn("score", F.col("score.score"))
