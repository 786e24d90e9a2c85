"""Mining hard negatives: rows that score nearly as high as an anchor's positives, with another label.

Scores are inner products of integer vectors.  Every vector is cut into segments, and each
segment is summed up by its mean and its deviation.  For two vectors, the product of the means,
plus or minus the product of the deviations, bounds a segment's share of the score.  Pairs whose
bounds rule them out leave, the segments of the others are halved twice, and what remains is
scored exactly.  Limits rise as better rows are found, and no row is left out otherwise.

Anchors are taken in sets of bounded size that every task holds, so no vector is shuffled for the
comparison.  Rows with a null id, label or vector, or with a null component, take no part.  Of rows
that share an id the least takes part.  Missing components of shorter vectors count as 0.  Scores
must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricestar.llm.tables import read, saved

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
#: Components of a segment, from the first bounds to the last.
SEGMENTS = (16, 8, 4)
#: Anchors that every task holds at once; more anchors take more passes.
ANCHORS = 1 << 17
#: Anchors and vectors that are compared at once.
GROUP, ROWS = 256, 2048

NONE = np.iinfo(np.int64).min


class Highest:
    """The highest scores of many lists, equal ones by id."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.scores, self.ids = np.full((lists, size), NONE), np.zeros((lists, size), np.int64)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(lists)
        lists = np.append(lists, np.repeat(touched, self.size))
        scores, ids = np.append(scores, self.scores[touched]), np.append(ids, self.ids[touched])
        order = np.lexsort((ids, -np.maximum(scores, NONE + 1), lists))
        lists = lists[order]
        rank = np.arange(len(order)) - np.searchsorted(lists, lists)
        order, lists, rank = order[rank < self.size], lists[rank < self.size], rank[rank < self.size]
        self.scores[lists, rank], self.ids[lists, rank] = scores[order], ids[order]

    def rows(self) -> pa.RecordBatch:
        lists, places = np.nonzero(self.scores != NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(lists), pa.array(self.ids[lists, places]), pa.array(self.scores[lists, places])],
            names=["list", "vec_id", "score"])


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows of one matrix, at least ``width`` wide; missing places are 0."""
    sizes = column.value_lengths().to_numpy()
    width = -(-max(width, int(sizes.max(initial=1))) // SEGMENTS[0]) * SEGMENTS[0]
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def summaries(vectors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled means and deviations of all segments, whose products bound an inner product."""
    parts = vectors.reshape(len(vectors), -1, size).astype(np.float64)
    means = parts.mean(axis=2)
    return means * np.sqrt(size), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def exact(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products; floating-point numbers hold them exactly up to 2 ** 53 and are faster."""
    reach = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if reach < 1 << 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def scored_pairs(anchors: np.ndarray, vectors: np.ndarray, wanted: np.ndarray, low: np.ndarray,
                 high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, vector and score of each wanted pair that scores from ``low`` to ``high`` of its anchor."""
    own, others = np.arange(len(anchors)), np.arange(len(vectors))
    low, high = low.astype(np.float64), high.astype(np.float64)
    for size in (*SEGMENTS, 0):
        rows, columns = wanted.any(axis=1), wanted.any(axis=0)
        own, others, wanted = own[rows], others[columns], wanted[np.ix_(rows, columns)]
        if not wanted.size or not size:
            break
        (means, spread), (other_means, other_spread) = summaries(anchors[own], size), summaries(vectors[others], size)
        centre, reach = means @ other_means.T, spread @ other_spread.T
        reach += 1e-9 * (1 + np.abs(centre) + reach)  # rounding
        wanted &= (centre + reach >= low[own, None]) & (centre - reach <= high[own, None])
    scores = exact(anchors[own], vectors[others])
    a, b = np.nonzero(wanted & (scores >= low[own, None]) & (scores <= high[own, None]))
    return own[a], others[b], scores[a, b]


def _positives(shared, size: int):
    """Each anchor's highest-scoring other rows of its label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors = shared.value
        found = Highest(len(ids), size)
        for own, other_ids, other_labels, vectors, anchors in _compared(batches, anchors):
            wanted = (labels[own, None] == other_labels) & (ids[own, None] != other_ids)
            a, b, scores = scored_pairs(anchors[own], vectors, wanted, found.scores[own, -1], np.full(len(own), np.inf))
            found.add(own[a], scores, other_ids[b])
        yield found.rows()

    return run


def _negatives(shared, size: int):
    """For each positive the highest-scoring rows of other labels in its range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, labels, anchors, begins, positive = shared.value
        found = Highest(len(positive), size)
        for own, other_ids, other_labels, vectors, anchors in _compared(batches, anchors):
            own = own[begins[own] < begins[own + 1]]
            if not len(own):
                continue
            first, count = begins[own], begins[own + 1] - begins[own]
            least = np.maximum(-(-LOWEST * positive // 100), found.scores[:, -1])
            most = HIGHEST * positive // 100
            # An anchor needs what any of its positives needs.
            edges = np.column_stack([first, first + count]).ravel()
            low = np.minimum.reduceat(np.append(least, 0), edges)[::2]
            high = np.maximum.reduceat(np.append(most, 0), edges)[::2]
            wanted = labels[own, None] != other_labels
            a, b, scores = scored_pairs(anchors[own], vectors, wanted, low, high)
            for k in range(int(count.max())):
                has = count[a] > k
                slot = np.where(has, first[a] + k, 0)
                good = has & (scores >= least[slot]) & (scores <= most[slot])
                found.add(slot[good], scores[good], other_ids[b[good]])
        yield found.rows()

    return run


def _compared(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple]:
    """Groups of anchors with the vectors they are compared with, both of one width."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            vectors = matrix(part["vector"], anchors.shape[1])
            if vectors.shape[1] > anchors.shape[1]:
                anchors = np.pad(anchors, ((0, 0), (0, vectors.shape[1] - anchors.shape[1])))
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            for first in range(0, len(anchors), GROUP):
                yield np.arange(first, min(first + GROUP, len(anchors))), ids, labels, vectors, anchors


def _best(rows: DataFrame, size: int) -> DataFrame:
    place = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   anchors_at_once: int = ANCHORS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, vector`` with whole numbers as components; ``anchors`` has the
    ``vec_id`` of those rows that are anchors.
    """
    spark = vectors.sparkSession
    known = vectors.where("vec_id is not null and label is not null and not exists(vector, x -> x is null)")
    rows = saved(known.groupBy(F.col("vec_id").cast("long")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))).alias("row"))
        .select("vec_id", "row.label", "row.vector"))
    chosen = saved(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"))
    passes = -(-chosen.count() // anchors_at_once) or 1
    result = None
    for turn in range(passes):
        # Anchors of one label stand together, so that a group of them needs fewer vectors.
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow().sort_by("label")
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        packed = matrix(own["vector"].combine_chunks())
        share = spark.sparkContext.broadcast
        near = _best(rows.mapInArrow(_positives(share((ids, labels, packed)), positives),
                                     "list long, vec_id long, score long"), positives).toPandas()
        near = near.sort_values(["list", "rank"])
        begins = np.searchsorted(near["list"].to_numpy(), np.arange(len(ids) + 1))
        scores = near["score"].to_numpy().astype(np.int64)
        far = _best(rows.mapInArrow(_negatives(share((ids, labels, packed, begins, scores)), negatives),
                                    "list long, vec_id long, score long"), negatives)
        pairs = spark.createDataFrame(
            pa.table({"list": np.arange(len(near)), "anchor_id": ids[near["list"].to_numpy().astype(np.int64)],
                      "positive_id": near["vec_id"].to_numpy().astype(np.int64), "positive_score": scores}))
        found = far.join(F.broadcast(pairs), "list").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        result = found if result is None else result.union(found)
    return result


def label_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hard negatives of one embedding in 50, where one row in seven has a label that may be wrong.

    Components become whole 256ths.  Rows with a component that is no finite number take no part.
    """
    embeddings = read(spark, input_dir, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = embeddings.select(
        "vec_id", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
