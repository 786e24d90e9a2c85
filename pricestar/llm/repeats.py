"""Removing long byte strings that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere else, in
another document or in the same one.  Strings never cross documents and are judged on the
input, not on what is left.

The start positions of all strings are ranked by prefix doubling: Spark sorts positions by the
names of their first half, then by pairs of names at a growing offset, and positions whose name
is unique leave.  Three things keep the sorts small.

- Every string has one position inside it, its anchor, that depends on its content alone: where
  the half-length string with the smallest hash begins.  So equal strings have equal anchors, and
  the first sort takes about one position in 50 instead of all.
- Neighbouring strings with the same anchor are sorted as one range.  If the text they cover
  together occurs again as a whole, all of them are repeated.
- Only ranges whose common text occurs again but whose whole text does not are taken apart, first
  into ranges of ``PIECE`` strings and then into single strings.  Of equal ranges one is taken
  apart, for the others to be compared with.

Null text counts as empty.  Rows that repeat are copies of each other, like any equal texts.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from pricestar.llm.arrow_text import BLOCK_BYTES, _powers, blocks, mix
from pricestar.llm.tables import read

LENGTH = 200
#: Strings that are compared as one range before they are compared one by one.
PIECE = 8

#: Strings that start at ``at - far`` to ``at - near``; ``common`` and ``whole`` name the text that
#: all of them hold and the text that they cover.
_RANGE = "common long, whole long, _id long, _body int, at int, near int, far int"
_FIELDS = ("common", "whole", "_id", "_body", "at", "near", "far")


def namer(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit names to byte spans of ``data``; equal spans have equal names."""
    power, inverse = _powers(1 << max(20, int(len(data) + 1).bit_length()))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=prefix[1:])
    return lambda starts, ends: mix((prefix[ends] - prefix[starts]) * inverse[starts]).view(np.int64)


def _parts(column: pa.Array, margin: int) -> Iterator[tuple]:
    """``(first row, skipped bytes, data, row offsets, low, high)`` of texts in parts of bounded size.

    Each byte lies in one part's ``low`` to ``high``; a part of a long text also holds ``margin``
    bytes around that.
    """
    for first, last, data, offsets in blocks(column):
        size = len(data)
        if size <= 2 * BLOCK_BYTES:
            yield first, 0, data, offsets, 0, size
            continue
        for low in range(0, size, BLOCK_BYTES):
            a, b = max(0, low - margin), min(size, low + BLOCK_BYTES + margin)
            yield first, a, data[a:b], np.array([0, b - a]), low - a, min(low + BLOCK_BYTES, size) - a


def _batch(keys: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    common, whole, *places = columns
    taken = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(common), pa.array(whole), keys["_id"].take(taken), keys["_body"].take(taken),
         *(pa.array(x.astype(np.int32)) for x in places)], names=_FIELDS)


def _anchored(length: int):
    """Ranges of all strings of ``length`` bytes that share an anchor."""
    half = length // 2
    width = length - half + 1  # places where a string's anchor can be

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, skipped, data, offsets, low, high in _parts(batch["text"], 2 * length):
                if len(data) < length:
                    continue
                name = namer(data)
                begin = np.arange(len(data) - half + 1)
                # The smallest hash wins, then the first place; both fit one number.
                order = name(begin, begin + half).view(np.uint64) >> np.uint64(32) << np.uint64(32)
                least, span = order | begin.astype(np.uint64), 1
                while 2 * span <= width:
                    least = np.minimum(least[:-span], least[span:])
                    span *= 2
                count = len(data) - length + 1
                least = np.minimum(least[:count], least[width - span:][:count])
                anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
                start = np.flatnonzero(np.arange(count) + length <= offsets[row + 1])
                start = start[(start >= low) & (start < high)]
                if not len(start):
                    continue
                own = anchor[start]
                opens = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1)))
                a, b, at = start[opens], start[np.append(opens[1:], len(start)) - 1], own[opens]
                rows = row[a]
                yield _batch(batch, first + rows, name(at, at + half), name(a, b + length),
                             at - offsets[rows] + skipped, at - b, at - a)

    return run


def _taken_apart(length: int, width: int):
    """The undecided ranges of each document as ranges of ``width`` strings, aligned to the anchor."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = _spans(batch["_spans"])
            rows, spans = rows[~spans["found"]], {k: v[~spans["found"]] for k, v in spans.items()}
            for first, skipped, data, offsets, low, high in _parts(batch["text"], 2 * length):
                at = spans["at"] - skipped
                own = np.flatnonzero((rows >= first) & (rows < first + len(offsets) - 1) & (at >= 0))
                at = at[own] + offsets[rows[own] - first]
                inside = (at >= low) & (at < high)
                own, at = own[inside], at[inside]
                if not len(own):
                    continue
                near, far = spans["near"][own], spans["far"][own]
                pieces = far // width - near // width + 1
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces - near // width, pieces)
                own, at, near, far = (np.repeat(x, pieces) for x in (own, at, near, far))
                near, far = np.maximum(near, piece * width), np.minimum(far, piece * width + width - 1)
                name, start = namer(data), at - piece * width
                if width == 1:  # the two halves name a string better than one number can
                    common, whole = name(start, start + half), name(start + half, start + length)
                else:
                    common, whole = name(start, start + length - width + 1), name(at - far, at - near + length)
                yield _batch(batch, rows[own], common, whole, spans["at"][own], near, far)

    return run


def _spans(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Rows and fields of a column of lists of ranges."""
    rows = np.repeat(np.arange(len(column)), pc.list_value_length(column).fill_null(0).to_numpy())
    values = column.flatten()
    fields = {x: values.field(x).to_numpy(zero_copy_only=False) for x in ("at", "near", "far", "found")}
    return rows, {k: v if k == "found" else v.astype(np.int64) for k, v in fields.items()}


def _compared(single: bool):
    """Compare sorted ranges with their neighbours.

    Returns ranges whose whole text occurs again as found, and one of each different whole text
    as not found if its common text occurs with another one.  A run of equal common texts may go on
    in the neighbouring partitions, so the first range of a partition and of its last run are
    returned too.  Of ``single`` strings only those are not found, and they keep their names.
    """
    schema = pa.schema([("_id", pa.int64()), ("_body", pa.int32()), ("at", pa.int32()), ("near", pa.int32()),
                        ("far", pa.int32()), ("found", pa.bool_()), ("common", pa.int64()), ("whole", pa.int64())])

    def result(rows: dict[str, np.ndarray], which: np.ndarray, found: bool) -> pa.RecordBatch:
        names = [pa.array(rows[x][which]) if single and not found else pa.nulls(len(which), pa.int64())
                 for x in ("common", "whole")]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(rows[x][which]) for x in _FIELDS[2:]), pa.array(np.full(len(which), found)), *names],
            schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = {x: np.zeros(0, np.int64) for x in _FIELDS}
        opening = None  # first range of the open run while the run holds one whole text only
        in_run, in_text = np.array([True]), np.array([False])  # of the first row not yet handled
        for batch in chain(batches, [None]):
            rows, size = last, len(last["at"])
            if batch is not None:
                rows = {x: np.concatenate([last[x], batch[x].to_numpy()]) for x in _FIELDS}
                size = len(rows["at"]) - 1  # what follows the last row isn't known yet
            if size < 0 or not len(rows["at"]):
                continue
            common = rows["common"][1:] == rows["common"][:-1]
            text = common & (rows["whole"][1:] == rows["whole"][:-1])
            in_run, in_text = np.append(in_run, text if single else common), np.append(in_text, text)
            again = in_text[:size] | np.append(in_text[1:], False)[:size]
            fresh = ~in_text[:size] & in_run[:size]  # another whole text in an open run
            heads = np.flatnonzero(~in_run[:size])
            run_of = np.cumsum(~in_run[:size])
            mixed = np.bincount(run_of[fresh], minlength=len(heads) + 1) > 0
            if opening is not None and mixed[0]:
                yield result(opening, np.array([0]), False)
            if mixed[0] or len(heads):
                opening = None
            if len(heads) and not mixed[-1]:
                opening = {x: v[heads[-1]:heads[-1] + 1] for x, v in rows.items()}
            yield result(rows, np.flatnonzero(again), True)
            yield result(rows, np.append(np.flatnonzero(fresh), heads[mixed[1:]]), False)
            last = {x: v[size:] for x, v in rows.items()}
            in_run, in_text = in_run[size:size + 1], in_text[size:size + 1]
        if opening is not None:
            yield result(opening, np.array([0]), False)

    return run


def _ranked(ranges: DataFrame, single: bool = False) -> DataFrame:
    """``_id, _body, _spans``: per document, what comparing its ranges with all others shows."""
    # Whatever many documents share spreads over partitions, as ties are ordered by document.
    ordered = (ranges.repartitionByRange("common", "whole", "_id", "_body", "at")
               .sortWithinPartitions("common", "whole", "_id", "_body", "at"))
    shown = ordered.mapInArrow(_compared(single), "_id long, _body int, at int, near int, far int, found boolean, "
                                                  "common long, whole long")
    if single:  # a text that two partitions share: at most two rows of each are not found yet
        met = shown.where("not found").groupBy("common", "whole").agg(
            F.count("*").alias("times"), F.collect_list(F.struct("_id", "_body", "at", "near", "far")).alias("places"))
        late = met.where("times > 1").select(F.inline("places")).withColumn("found", F.lit(True))
        shown = shown.where("found").select(*late.columns).union(late)
    return shown.groupBy("_id", "_body").agg(F.collect_list(F.struct("at", "near", "far", "found")).alias("_spans"))


def _covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of byte spans as sorted spans that neither overlap nor touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[opens], reach[np.append(opens[1:], len(starts)) - 1]


def _cut(length: int, own: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_spans(batch[x]) for x in ("_spans", "_spans1", "_spans2")]
            rows = np.concatenate([r[s["found"]] for r, s in found])
            begin, end = (np.concatenate([(s["at"] - s[x])[s["found"]] for _, s in found]) for x in ("far", "near"))
            order = np.argsort(rows, kind="stable")
            bounds = np.searchsorted(rows[order], np.arange(len(batch) + 1))
            kept, sizes, removed, spans = [], [], [], []
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                text = text.as_py() or b""
                which = order[bounds[i]:bounds[i + 1]]
                a, b = _covered(begin[which], end[which] + length) if len(which) else (which, which)
                edges = zip([0, *b.tolist()], [*a.tolist(), len(text)])
                kept.append(b"".join(text[x:y] for x, y in edges) if len(a) else text)
                sizes.append(len(text))
                removed.append(int((b - a).sum()))
                spans.append(len(a))
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in own), pa.array(kept, pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                names=[*own, "kept_bytes", "n_bytes", "n_removed", "n_spans"])

    return run


def drop_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with ``kept_bytes``, the UTF-8 text without repeated strings of ``length`` bytes.

    ``n_bytes`` counts the bytes of the text, ``n_removed`` those that went and ``n_spans`` the runs
    in which they went.  Columns of these names are replaced.  ``length`` is at least 2.
    """
    new = {"kept_bytes": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    documents = documents.drop(*new)
    # The hash tells apart different texts that share an id.
    key: dict[str, Column] = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)), "_body": F.hash("text")}
    texts = documents.withColumns(key)
    joined = lambda left, right, name: left.join(
        right.withColumnRenamed("_spans", name), ["_id", "_body"], "left")
    by_anchor = _ranked(texts.select("text", *key).mapInArrow(_anchored(length), _RANGE))
    by_piece = _ranked(joined(texts, by_anchor, "_spans").mapInArrow(_taken_apart(length, min(PIECE, length // 2)), _RANGE))
    by_string = _ranked(joined(texts, by_piece, "_spans").mapInArrow(_taken_apart(length, 1), _RANGE), single=True)
    found = joined(joined(joined(texts, by_anchor, "_spans"), by_piece, "_spans1"), by_string, "_spans2")
    schema = T.StructType([*documents.schema.fields, *(T.StructField(k, v) for k, v in new.items())])
    return found.mapInArrow(_cut(length, documents.columns), schema)


def repeat_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """What every document loses to repeated strings of 200 bytes, with a digest of what it keeps."""
    return drop_repeats(read(spark, input_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
