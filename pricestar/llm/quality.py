"""Document quality from text statistics and gradient-boosted trees.

Statistics are computed for whole texts, many at a time: shares of character classes, word
and line lengths, and how often words repeat.  Null text counts as empty.  The trees learn
from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm import boosted_trees
from pricestar.llm.arrow_text import ASCII_SPACE, blocks, hash_spans, spans
from pricestar.llm.tables import crc_bucket, labelled_sample, read

#: Labelled documents the trees learn from.
SAMPLE = 20_000
#: Documents that score lower are judged poor.
THRESHOLD = 0.3

CLASSES = ("upper", "lower", "digit", "space", "line", "stop", "symbol", "bracket", "other")
_CLASS = np.full(256, CLASSES.index("other"), np.int64)
for _name, _members in {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789", "space": b" \t\r\v\f", "line": b"\n", "stop": b".,;:?'\"-",
    "symbol": b"!#$%&*+/=@\\^_`|~", "bracket": b"()<>[]{}",
}.items():
    _CLASS[list(_members)] = CLASSES.index(_name)

STATISTICS = (*CLASSES, "log_words", "word_length", "long_words", "distinct_words", "same_as_previous",
              "log_lines", "symbol_ends", "upper_words")


def statistics(column: pa.Array) -> Iterator[np.ndarray]:
    """One row of ``STATISTICS`` for each whole text, some rows at a time, in order."""
    for first, last, data, offsets in blocks(column):
        rows, size = last - first, np.diff(offsets)
        kind = _CLASS[data]
        row = np.repeat(np.arange(rows), size)
        counts = np.bincount(row * len(CLASSES) + kind, minlength=rows * len(CLASSES))
        counts = counts.reshape(rows, len(CLASSES))
        starts, ends, word = spans(~ASCII_SPACE[data], offsets)
        words = np.diff(word)
        hashes, length = hash_spans(data, starts, ends), ends - starts
        owner = np.repeat(np.arange(rows), words)

        def share(flags):
            return np.bincount(owner, flags, rows) / np.maximum(words, 1)

        repeats = np.zeros(len(hashes))
        repeats[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        # Sorting by row and hash puts equal words of a text side by side.
        keys = np.sort((hashes >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40)))
        fresh = np.ones(len(keys))
        fresh[1:] = keys[1:] != keys[:-1]
        symbol = CLASSES.index("symbol")
        yield np.column_stack([
            counts / np.maximum(size, 1)[:, None], np.log1p(words), share(length), share(length > 20),
            np.bincount((keys >> np.uint64(40)).astype(np.int64), fresh, rows) / np.maximum(words, 1),
            share(repeats), np.log1p(counts[:, CLASSES.index("line")]),
            share(kind[ends - 1] == symbol if len(ends) else length),
            share(kind[starts] == 0 if len(starts) else length)])


def score(documents: DataFrame, model: boosted_trees.Trees, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score``, higher for good texts, and ``predicted``; other columns stay."""
    made = ("score", "predicted")
    own = documents.drop(*made)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.probability(x) for x in statistics(batch["text"])]
            scores = np.concatenate([np.zeros(0), *parts])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*batch.schema.names, *made])

    schema = own.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return own.mapInArrow(run, schema)


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> boosted_trees.Trees:
    """Trees that tell ``labels.quality`` from the statistics of at most ``sample`` documents."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.concatenate([np.zeros((0, len(STATISTICS))), *statistics(batch["text"])])
            yield pa.RecordBatch.from_arrays(
                [batch["target"], pa.array(list(rows), pa.list_(pa.float64()))], names=["target", "row"])

    rows = (labelled_sample(documents, labels, "quality", sample)
            .mapInArrow(measure, "target int, row array<double>").toArrow())
    inputs = np.array(rows["row"].to_pylist()).reshape(-1, len(STATISTICS))
    return boosted_trees.fit(inputs, rows["target"].to_numpy().astype(float))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    documents, labels = read(spark, input_dir, "documents"), read(spark, input_dir, "labels")
    held_out = crc_bucket("doc_id", 5) == 0
    model = learn(documents, labels.where(~held_out))
    return (score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
