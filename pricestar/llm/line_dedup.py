"""Dropping lines that many documents repeat.

Lines travel as 128-bit hashes, never as text.  The hashes are range-partitioned and
sorted by hash, document and position, so each line's occurrences stream past in order.
The result is one compressed keep bitmap per document that loses lines; the bitmaps are
then applied to the texts.

A line's key is the line stripped of ASCII white space with A-Z lower-cased; lines with an
empty key are always kept.  Null text counts as one empty line.  Rows that are equal in
``doc_id`` and text count as one document, and each of them is returned.

With ``keep_first`` a common line stays where it occurs first, by ``doc_id`` and position, so
no line leaves the corpus altogether.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from pricestar.llm.tables import read

MIN_DOCUMENTS = 10

_LINE = pa.schema([("doc_id", pa.int64()), ("body", pa.int64()), ("high", pa.int64()),
                   ("low", pa.int64()), ("position", pa.int32())])
_DROP = pa.schema([("doc_id", pa.int64()), ("body", pa.int64()), ("position", pa.int32()),
                   ("high", pa.int64()), ("low", pa.int64()), ("documents", pa.int64())])


def line_key(line: bytes) -> bytes:
    """The line without surrounding ASCII white space, A-Z lower-cased."""
    return line.strip().lower()  # bytes methods touch ASCII only


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_128_digest
    for batch in batches:
        rows, positions, digests = [], [], []
        for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            for position, line in enumerate((text or b"").split(b"\n")):
                if key := line.strip().lower():
                    rows.append(row)
                    positions.append(position)
                    digests.append(digest(key))
        rows = np.array(rows, np.int64)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows)), batch["body"].take(pa.array(rows)),
             pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
             pa.array(np.array(positions, np.int32))], schema=_LINE)


def _common_lines(min_documents: int, keep_first: bool = False):
    """Stream sorted line hashes and return the places of lines in enough documents.

    A run of equal hashes is held back only until its ``min_documents``-th document shows,
    so memory stays bounded.  A partition's first and last run may go on in its neighbours:
    their held rows are returned with the hash and the run's document count, to be summed.
    With ``keep_first`` the place that opens a run is not returned, except for such a run: there
    the first of the places returned with the hash is the line's first occurrence.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the open run while it is below the limit
        run, last, documents, first_run = None, None, 0, True
        opening, opened = None, []  # where the open run begins, and that row if the run may go on elsewhere

        def summary(open_end: bool) -> Iterator[pa.RecordBatch]:
            # What an unfinished run contributes: its count once, and the rows not yet decided.
            if run is None or not open_end:
                return
            high, low = run
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()),
                 pa.array([high]), pa.array([low]), pa.array([documents])], schema=_DROP)
            for rows in opened + held:
                n = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["body"], rows["position"], pa.array([high] * n, pa.int64()),
                     pa.array([low] * n, pa.int64()), pa.array([0] * n, pa.int64())], schema=_DROP)

        def decided(rows: pa.RecordBatch) -> pa.RecordBatch:
            n = len(rows)
            return pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["body"], rows["position"], pa.nulls(n, pa.int64()),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], schema=_DROP)

        for batch in batches:
            if not len(batch):
                continue
            high, low = (batch[c].to_numpy() for c in ("high", "low"))
            doc = batch["doc_id"].fill_null(-(1 << 63)).to_numpy()
            body, position = (batch[c].to_numpy() for c in ("body", "position"))
            new_run = np.ones(len(batch), bool)
            new_run[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            new_doc = new_run.copy()
            new_doc[1:] |= (doc[1:] != doc[:-1]) | (body[1:] != body[:-1])
            counted = np.cumsum(new_doc)
            starts = np.append(np.flatnonzero(new_run), len(batch))
            keep = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                key = (int(high[a]), int(low[a]))
                fresh = int(counted[b - 1] - counted[a]) + 1
                if key == run:
                    fresh -= last == (doc[a], body[a])
                else:
                    if run is not None:
                        yield from summary(first_run)
                        first_run = False
                    run, documents, held, opened = key, 0, [], []
                    if keep_first:
                        opening = doc[a], body[a], position[a]
                        if first_run or b == len(batch):
                            opened = [batch.slice(a, 1)]
                documents += fresh
                last = (doc[b - 1], body[b - 1])
                while keep_first and a < b and (doc[a], body[a], position[a]) == opening:
                    a += 1  # equal rows are one document, so they keep the line together
                if documents >= min_documents:
                    for rows in held:
                        yield decided(rows)
                    held = []
                    keep.append(np.arange(a, b))
                elif first_run or b == len(batch):
                    held.append(batch.slice(a, b - a))
            if keep:
                yield decided(batch.take(pa.array(np.concatenate(keep))))
        yield from summary(True)

    return stream


def _bitmap(positions: list[int]) -> bytes:
    keep = np.ones(max(positions) // 8 * 8 + 8, bool)  # whole bytes, so no padding reads as 0
    keep[positions] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped = batch["dropped"].to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["body"], pa.array(map(_bitmap, dropped), pa.binary())],
            names=["doc_id", "body", "keep_bitmap"])


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with ``body``, the text's hash, which tells apart rows that share an id."""
    return documents.withColumn("body", F.xxhash64("text"))


def keep_bitmaps(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                 keep_first: bool = False) -> DataFrame:
    """``doc_id, body, keep_bitmap`` for each document with a line in ``min_documents`` documents.

    The bitmap is zlib-compressed and has one bit per line, 1 to keep it; lines after its end
    and documents without a bitmap are kept whole.
    """
    lines = keyed(documents.select("doc_id", "text")).mapInArrow(
        _lines, "doc_id long, body long, high long, low long, position int")
    # One document's copies of a line stay together, while a frequent line spreads over tasks.
    ordered = (lines.repartitionByRange("high", "low", "doc_id", "body")
               .sortWithinPartitions("high", "low", "doc_id", "body", "position"))
    places = ordered.mapInArrow(
        _common_lines(min_documents, keep_first),
        "doc_id long, body long, position int, high long, low long, documents long")
    # Only a few rows at partition borders are undecided; the others keep a route of their own.
    route = Window.partitionBy(
        "high", "low", F.when(F.col("high").isNull(), F.xxhash64("doc_id", "body", "position")))
    place = F.struct("doc_id", "body", "position")
    first = F.min(F.when(F.col("position").isNotNull(), place)).over(route)
    again = F.col("high").isNull() | (place != first) if keep_first else F.lit(True)
    dropped = (places.withColumn("total", F.sum("documents").over(route)).withColumn("again", again)
               .where("position is not null and again and (high is null or total >= %d)" % min_documents)
               .groupBy("doc_id", "body").agg(F.collect_set("position").alias("dropped")))
    return dropped.mapInArrow(_bitmaps, "doc_id long, body long, keep_bitmap binary")


def _kept(text: str | None, bitmap: bytes | None) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    if bitmap is None:
        return text or "", len(lines), 0
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
    drop = set(np.flatnonzero(keep == 0).tolist())
    return "\n".join(x for i, x in enumerate(lines) if i not in drop), len(lines), len(drop)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with ``kept_text``, ``n_lines`` and ``n_dropped``; other columns stay."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_kept(t, b) for t, b in zip(batch["text"].to_pylist(),
                                                batch["_keep_bitmap"].to_pylist())]
            names = [n for n in batch.schema.names if n != "_keep_bitmap"]
            texts, lines, dropped = zip(*kept) if kept else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(texts, pa.string()),
                 pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                names=[*names, "kept_text", "n_lines", "n_dropped"])

    found = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("body").alias("_body"),
                           F.col("keep_bitmap").alias("_keep_bitmap"))
    new = ("kept_text", "n_lines", "n_dropped")
    own = documents.drop(*new)
    joined = (own.join(found, own["doc_id"].eqNullSafe(F.col("_doc"))
                       & (F.xxhash64(own["text"]) == F.col("_body")), "left")
              .drop("_doc", "_body"))
    schema = T.StructType([*own.schema.fields, T.StructField("kept_text", T.StringType()),
                           T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(apply, schema)


def drop_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      keep_first: bool = False) -> DataFrame:
    """``documents`` with the text that remains after every common line has gone.

    ``keep_first`` leaves each common line at its first occurrence.
    """
    return apply_bitmaps(documents, keep_bitmaps(documents, min_documents, keep_first))


def common_line_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    documents = read(spark, input_dir, "documents").select("doc_id", "text")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
