"""Language identification from averaged subword embeddings.

Each text is the average of the embeddings of its hashed byte 3-grams and
4-grams, taken over whole texts with white space and letter case levelled; a
linear softmax layer reads the language off that average.  Both layers are
trained by stochastic gradient descent in numpy on a bounded sample.  Because
the classifier is linear in the average, embedding and output layer fold into
one small table for scoring: every n-gram adds one row of it.

A held-back part of the sample sets the softmax temperature and the score
below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.llm.byte_text import LOWER, WORDLIKE, per_text, slices, text_buffer
from terracarbon.llm.sampling import balanced_sample, even_order

UNDETERMINED = "und"

# Digits, punctuation and white space all count as one boundary mark.
_LEVEL = np.where(WORDLIKE, LOWER, 0x20).astype(np.uint8)
_LEVEL[0x30:0x3A] = 0x20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # buckets x languages: what one n-gram adds to the logits
    bias: np.ndarray
    temperature: float
    reject_below: float

    @property
    def buckets(self) -> int:
        return len(self.table)


def _buckets(data: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 3-gram and of the 4-gram that start at each byte."""
    b = np.concatenate([_LEVEL[data], np.full(3, 0x20, np.uint8)]).astype(np.uint32)
    n = len(data)
    three = b[:n] * np.uint32(0x9E3779B1) + b[1 : n + 1] * np.uint32(0x85EBCA6B) + b[2 : n + 2] * np.uint32(0xC2B2AE35)
    four = three * np.uint32(0x27D4EB2F) + b[3 : n + 3] * np.uint32(0x165667B1)
    shift = np.uint32(32 - int(buckets).bit_length() + 1)
    return (three * np.uint32(0x2C1B3C6D)) >> shift, (four * np.uint32(0x2C1B3C6D)) >> shift


def _averages(texts: pa.Array, buckets: int) -> np.ndarray:
    """Share of each bucket among the n-grams of each text."""
    data, offsets = text_buffer(texts)
    out = np.zeros((len(texts), buckets), np.float32)
    for i in range(len(texts)):
        part = data[offsets[i] : offsets[i + 1]]
        if len(part):
            three, four = _buckets(part, buckets)
            out[i] = np.bincount(np.concatenate([three, four]), minlength=buckets) / (2 * len(part))
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    z = np.exp(logits - logits.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 4000,
    buckets: int = 8192,
    dimensions: int = 16,
    epochs: int = 40,
    wanted_precision: float = 0.99,
) -> LanguageModel:
    """Train on at most about ``sample_rows`` rows with a language and a text, evenly over languages.

    ``buckets`` must be a power of two.  Without any usable row the model
    knows no language and calls everything undetermined.
    """
    rows = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(key, lang, text)
    sample = balanced_sample(rows, lang, key, sample_rows)
    languages = tuple(sorted(set(sample[lang].to_pylist())))
    if not languages:
        return LanguageModel((), np.zeros((buckets, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    y = np.searchsorted(np.array(languages), np.array(sample[lang].to_pylist()))
    x = _averages(sample[text].combine_chunks(), buckets)
    order = even_order(len(y))
    held = order[: len(order) // 5] if len(order) >= 50 else order
    train = order[len(order) // 5 :] if len(order) >= 50 else order

    rng = np.random.default_rng(11)
    embed = rng.normal(0, 0.1, (buckets, dimensions)).astype(np.float32)
    out = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    squares = [np.full_like(p, 1e-8) for p in (embed, out, bias)]
    for _ in range(epochs):
        rng.shuffle(train)
        for i in range(0, len(train), 64):
            part = train[i : i + 64]
            hidden = x[part] @ embed
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            steps = (x[part].T @ (error @ out.T), hidden.T @ error, error.sum(axis=0))
            for p, step, square in zip((embed, out, bias), steps, squares, strict=True):
                square += step * step
                p -= 0.1 * step / np.sqrt(square)

    table = embed @ out
    logits = x[held] @ table + bias
    picks = logits.argmax(axis=1)
    losses = []
    temperatures = np.geomspace(0.05, 20, 40)
    for t in temperatures:
        p = _softmax(logits / t)[np.arange(len(held)), y[held]]
        losses.append(-np.log(np.maximum(p, 1e-9)).mean())
    temperature = float(temperatures[int(np.argmin(losses))])
    scores = _softmax(logits / temperature).max(axis=1)
    by_score = np.argsort(-scores, kind="stable")
    precision = np.cumsum((picks == y[held])[by_score]) / np.arange(1, len(held) + 1)
    good = np.flatnonzero(precision >= wanted_precision)
    reject = float(scores[by_score[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, table.astype(np.float32), bias, temperature, reject)


def _score(column: pa.Array, model: LanguageModel) -> pa.StructArray:
    data, offsets = text_buffer(column)
    n = len(column)
    sums = np.zeros((n, len(model.languages)))
    for a, b in slices(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        three, four = _buckets(part, model.buckets)
        for k in range(len(model.languages)):
            row = np.ascontiguousarray(model.table[:, k])
            sums[a:b, k] = per_text(row[three] + row[four], own)
    if not model.languages:
        names, score = np.full(n, UNDETERMINED, object), np.zeros(n)
    else:
        logits = sums / np.maximum(2 * np.diff(offsets), 1)[:, None] + model.bias
        p = _softmax(logits / model.temperature)
        names, score = np.array(model.languages, object)[p.argmax(axis=1)], p.max(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(score >= model.reject_below)],
        ["lang", "score", "accepted"],
    )


_RESULT = T.StructType(
    [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to every row.

    A null text, or one without any letter, is ``und`` with score 0.  Columns
    of these names are replaced.  ``lang_accepted`` is false where the score is
    below the level at which held-back rows reached the wanted precision.
    """

    @F.arrow_udf(_RESULT)
    def predict(column: pa.Array) -> pa.Array:
        return _score(column, model)

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_language", predict(F.col(text)))
    return found.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("_language.lang")).otherwise(F.lit(UNDETERMINED)),
            "lang_score": F.when(has_letter, F.col("_language.score")).otherwise(F.lit(0.0)),
            "lang_accepted": has_letter & F.col("_language.accepted"),
        }
    ).drop("_language")


def run_language_id(spark, root: str) -> DataFrame:
    """Language of every document; trained on the documents whose id falls in three of four folds."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_language_model(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )
