"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1.  One linear classifier over hashed byte n-grams
predicts each bit, and loss-weighted decoding picks the language whose codeword disagrees
least, weighting each bit by its classifier's accuracy.  A close second marks the text as
ambiguous.  Texts that are null or hold no letter are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricestar.llm.arrow_text import ASCII_LOWER, blocks
from pricestar.llm.tables import crc_bucket, read, saved

UNKNOWN = "und"
#: Hashed n-gram features: single bytes, pairs and triples share one table.
FEATURES = 4096
#: Labelled texts the classifiers learn from: per language, and in all.
SAMPLE_PER_LANGUAGE, SAMPLE = 800, 16_000
#: Decoding loss by which the best language must lead, else the text is ambiguous.
MARGIN = 0.1


def ngram_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit-length n-gram vectors of whole texts, some rows at a time, in order."""
    for first, last, data, offsets in blocks(column):
        rows = last - first
        data = ASCII_LOWER[data].astype(np.uint32)
        row = np.repeat(np.arange(rows, dtype=np.uint32), np.diff(offsets))
        table = np.zeros(rows * FEATURES)
        gram = np.zeros(len(data), np.uint32)
        for size in (1, 2, 3):
            gram = gram[:len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1:] + np.uint32(size)
            if not len(gram):
                break
            slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)  # the leading 12 bits
            inside = row[:len(gram)] == row[size - 1:]
            table += np.bincount((row[:len(gram)] * np.uint32(FEATURES) + slot)[inside],
                                 minlength=len(table))
        counts = np.sqrt(table.reshape(rows, FEATURES)).astype(np.float32)
        yield counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """One row of +1/-1 per language: every split of few languages, else well separated rows."""
    if languages <= 6:
        splits = [s for s in product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits or [(1,) * languages], np.float32).T
    random = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))

    def separation(code):
        distance = (bits - code @ code.T) / 2
        np.fill_diagonal(distance, bits)
        return distance.min()

    return max((random.choice(np.array([-1, 1], np.float32), (languages, bits))
                for _ in range(100)), key=separation)


@dataclass
class LanguageModel:
    """Languages, their codewords, and the bit classifiers with their accuracies."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    accuracy: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the chosen language, its score from 0 to 1, and whether it is ambiguous."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        loss = np.log1p(np.exp(-2 * margins[:, None, :] * self.code[None])) @ self.accuracy
        best = loss.argmin(axis=1)
        odds = np.exp(-10 * (loss - loss.min(axis=1, keepdims=True)))
        ranked = np.sort(loss, axis=1)
        close = ranked[:, 1] - ranked[:, 0] < MARGIN if loss.shape[1] > 1 else np.zeros(len(loss), bool)
        return best, 1 / odds.sum(axis=1), close


def fit(inputs: np.ndarray, labels: list[str], ridge: float = 0.3) -> LanguageModel | None:
    """Least-squares classifiers for every codeword bit; None without labelled texts."""
    if not labels:
        return None
    languages = sorted(set(labels))
    code = codewords(len(languages))
    target = code[[languages.index(x) for x in labels]]
    centre = inputs.mean(axis=0)
    inputs = inputs - centre
    offset = target.mean(axis=0)
    # Two forms of one solution: the smaller system is solved, so none is wider than FEATURES.
    if len(inputs) < inputs.shape[1]:
        dual = np.linalg.solve(inputs @ inputs.T + ridge * np.eye(len(inputs), dtype=np.float32),
                               target - offset)
        weights = inputs.T @ dual
    else:
        weights = np.linalg.solve(inputs.T @ inputs + ridge * np.eye(inputs.shape[1], dtype=np.float32),
                                  inputs.T @ (target - offset))
    right = ((inputs @ weights + offset) * target > 0).mean(axis=0)
    accuracy = np.maximum(2 * right - 1, 1e-3)
    weights = np.vstack([weights, offset - centre @ weights]).astype(np.float32)
    return LanguageModel(languages, code, weights, (accuracy / accuracy.sum()).astype(np.float32))


def labelled_texts(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                   most: int = SAMPLE) -> DataFrame:
    """``lang, text`` of at most ``per_language`` texts of each language, and about ``most`` in all.

    They are those with the smallest hashes.  A limit that follows from each language's count
    leaves about twice as many candidates as are wanted, however large the table is.
    """
    rows = documents.where("text is not null and lang is not null").select(
        "lang", "doc_id", F.xxhash64("doc_id").alias("turn"))
    counts = saved(rows.groupBy("lang").count())  # one row per language
    wanted = max(1, min(per_language, most // max(counts.count(), 1)))
    position = F.col("turn") / F.lit(2.0 ** 64) + 0.5  # from 0 to 1
    few = rows.join(F.broadcast(counts), "lang").where(position * F.col("count") <= 2 * wanted + 50)
    order = Window.partitionBy("lang").orderBy("turn", "doc_id")
    chosen = (few.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
              .select("doc_id", "lang"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")


def learn(documents: DataFrame) -> LanguageModel | None:
    """A model from a sample of ``documents``; only n-gram vectors of fixed size leave the executors."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for features in ngram_features(batch["text"]):
                rows = pa.array([row.tobytes() for row in features], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(start, len(rows)), rows],
                                                 names=["lang", "vector"])
                start += len(rows)

    sample = labelled_texts(documents).mapInArrow(vectors, "lang string, vector binary").toArrow()
    inputs = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(inputs, sample["lang"].to_pylist())


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``ambiguous``; other columns stay."""
    made = ("lang_pred", "score", "ambiguous")
    own = documents.drop(*made)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            known = batch["_has_letter"].fill_null(False).to_numpy(zero_copy_only=False)
            names = np.full(len(batch), UNKNOWN, object)
            scores, close, start = np.zeros(len(batch)), np.zeros(len(batch), bool), 0
            for features in ngram_features(batch["text"]) if model else ():
                part = slice(start, start + len(features))
                best, scores[part], close[part] = model.predict(features)
                names[part] = np.array(model.languages, object)[best]
                start = part.stop
            names[~known], scores[~known], close[~known] = UNKNOWN, 0, False
            kept = [n for n in batch.schema.names if n != "_has_letter"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in kept), pa.array(names, pa.string()), pa.array(scores),
                 pa.array(close)], names=[*kept, *made])

    schema = own.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(True)}).schema
    return own.withColumn("_has_letter", F.col("text").rlike(r"\p{L}")).mapInArrow(run, schema)


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read(spark, input_dir, "documents")
    held_out = crc_bucket("doc_id", 4) == 2
    return (identify(documents.select("doc_id", "text"), learn(documents.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"))
