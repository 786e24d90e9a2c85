"""Ranking all documents for each item of a query table by the terms they share.

Each task indexes the documents it holds: every term has a posting list, and each list is cut
into blocks of similar documents.  A block's summary holds, for every term, the largest value
that any of its documents reaches, so summary times item bounds the score of them all.  A block
is skipped only if that bound is below the scores already found, so the ranking is exact.

An item's lists are read from the rarest term on.  A document that is met for the first time
holds none of the terms before, so only the terms that remain count for the bound.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  Null text
holds none, and neither items nor documents without terms appear in the result.  A repeated item
is ranked once; repeated documents are ranked one by one.  Documents without an id count for
the statistics but are not returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricestar.llm.arrow_text import ASCII_LOWER, blocks, hash_spans, spans
from pricestar.llm.tables import read, saved

TOP = 20
#: Documents of a posting list that share a summary.
BLOCK = 32
#: Numbers that describe a document when similar ones are brought together.
SKETCH = 64
#: Bytes of items that are searched for at once; more items take more passes.
SHARED_BYTES = 4 << 20

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def term_names(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, term hashes, each row's first term)`` for blocks of texts."""
    for first, _, data, offsets in blocks(column):
        starts, ends, begins = spans(_TERM[data], offsets)
        yield first, hash_spans(ASCII_LOWER[data], starts, ends), begins


def ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each begin to its end, and which range each comes from."""
    sizes = ends - begins
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) + (begins - np.cumsum(sizes) + sizes)[which], which


@dataclass
class Items:
    """The items of one pass: their terms by number, rarest first, and how often each occurs."""

    ids: list
    names: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    terms: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    mean_terms: tuple[int, int] = (0, 1)

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        own = []
        for _, names, begins in term_names(rows["text"]):
            own += [names[a:b] for a, b in zip(begins[:-1], begins[1:])]
        items = cls(rows["item_id"].to_pylist(), np.unique(np.concatenate([np.zeros(0, np.uint64), *own])))
        for names in own:
            terms, times = np.unique(np.searchsorted(items.names, names), return_counts=True)
            items.terms.append(terms)
            items.times.append(times)
        return items

    def weigh(self, documents: int, terms: int, found_in: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents that hold them."""
        self.mean_terms = documents, max(terms, 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * found_in.get(t, 0) + 1)))
                                 for t in range(len(self.names))], np.int64)
        for i, terms in enumerate(self.terms):
            order = np.argsort(-self.weights[terms], kind="stable")
            self.terms[i], self.times[i] = terms[order], self.times[i][order]


def _counted(names: np.ndarray):
    """Per document its number of terms, and which of ``names`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, begins in term_names(batch["text"]):
                size = len(begins) - 1
                row = np.repeat(np.arange(size), np.diff(begins))
                slot = np.minimum(np.searchsorted(names, found), max(len(names) - 1, 0))
                known = names[slot] == found if len(names) else np.zeros(len(found), bool)
                keys, times = np.unique(row[known] * max(len(names), 1) + slot[known], return_counts=True)
                own = np.searchsorted(keys, np.arange(size + 1) * max(len(names), 1))
                lists = [pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(x.astype(np.int32)))
                         for x in (keys % max(len(names), 1), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, size), pa.array(np.diff(begins)), *lists],
                    names=["doc_id", "n_terms", "terms", "times"])

    return run


class PostingLists:
    """An index of some documents; each posting list is in the order of the documents' clusters."""

    def __init__(self, begins: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.begins, self.terms, self.values = begins, terms, values
        size = len(begins) - 1
        row = np.repeat(np.arange(size), np.diff(begins))
        sketch = np.bincount(row * SKETCH + terms % SKETCH, values, size * SKETCH).reshape(size, SKETCH)
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        cluster = np.argmax(sketch @ sketch[::BLOCK].T, axis=1)
        order = np.lexsort((cluster[row], terms))
        self.documents = row[order]
        self.lists, self.heads = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.heads[1:], len(order))
        self.peaks = np.maximum.reduceat(values[order], self.heads) if len(order) else self.heads
        self.summaries: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def summary(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest value of each term in each block of a list, by term and block."""
        if at not in self.summaries:
            documents = self.documents[self.heads[at]:self.ends[at]]
            entry, which = ranges(self.begins[documents], self.begins[documents + 1])
            keys = self.terms[entry].astype(np.int64) * (len(documents) // BLOCK + 1) + which // BLOCK
            order = np.argsort(keys, kind="stable")
            found, heads = np.unique(keys[order], return_index=True)
            self.summaries[at] = found, np.maximum.reduceat(self.values[entry[order]], heads)
        return self.summaries[at]

    def bounds(self, at: int, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What the documents of each block of a list can score at most with these terms."""
        count = (self.ends[at] - self.heads[at]) // BLOCK + 1
        keys, peaks = self.summary(at)
        terms = terms.astype(np.int64)
        entry, which = ranges(np.searchsorted(keys, terms * count), np.searchsorted(keys, (terms + 1) * count))
        out = np.zeros(count, np.int64)
        np.add.at(out, keys[entry] % count, peaks[entry] * times[which])
        return out

    def scores(self, documents: np.ndarray, weight: np.ndarray) -> np.ndarray:
        entry, which = ranges(self.begins[documents], self.begins[documents + 1])
        out = np.zeros(len(documents), np.int64)
        np.add.at(out, which, self.values[entry] * weight[self.terms[entry]])
        return out


class Best:
    """The highest scores so far, equal ones by id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.needed
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]


def search(index: PostingLists, ids: np.ndarray, terms: np.ndarray, times: np.ndarray, weight: np.ndarray,
           best: Best) -> None:
    """Add to ``best`` what the indexed documents score; ``weight`` is all zeros before and after."""
    at = np.searchsorted(index.lists, terms)
    held = at < len(index.lists)
    held[held] = index.lists[at[held]] == terms[held]
    at, terms, times = at[held], terms[held], times[held]
    rest = np.cumsum((index.peaks[at] * times)[::-1])[::-1]
    weight[terms] = times
    seen = np.zeros(len(ids), bool)
    for k, own in enumerate(at.tolist()):
        if rest[k] < best.needed:
            break
        documents = index.documents[index.heads[own]:index.ends[own]]
        if len(documents) <= BLOCK:
            groups, bounds = [documents], rest[k:k + 1]
        else:
            limits = index.bounds(own, terms[k:], times[k:])
            order = np.argsort(-limits, kind="stable")
            order = order[limits[order] >= best.needed]
            # The most promising blocks first, then more and more of the others at once.
            cuts = [0, *(4 ** np.arange(1, 12)).tolist()]
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:]) if a < len(order)]
            bounds = [limits[part[0]] for part in parts]
            groups = [(part[:, None] * BLOCK + np.arange(BLOCK)).ravel() for part in parts]
            groups = [documents[part[part < len(documents)]] for part in groups]
        for group, bound in zip(groups, bounds):
            if bound < best.needed:
                break
            group = group[~seen[group]]
            seen[group] = True
            best.add(index.scores(group, weight), ids[group])
    weight[terms] = 0


def _searched(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        found = [Best(top) for _ in items.ids]
        weight = np.zeros(len(items.names), np.int64)
        documents, all_terms = items.mean_terms
        for batch in batches:
            ids, size = batch["doc_id"].to_numpy(), batch["n_terms"].to_numpy()
            terms, times = (batch[x].flatten().to_numpy() for x in ("terms", "times"))
            begins = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy()))
            length = np.repeat(75 + 25 * size * documents // all_terms, np.diff(begins))
            times = times.astype(np.int64)
            values = items.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length))
            index = PostingLists(begins, terms, values)
            for own, repeats, best in zip(items.terms, items.times, found):
                search(index, ids, own, repeats, weight, best)
        sizes = [len(best.ids) for best in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), sizes), pa.int64()),
             *(pa.array(np.concatenate([np.zeros(0, np.int64), *(getattr(b, x) for b in found)]))
               for x in ("ids", "scores"))], names=["item", "doc_id", "score"])

    return run


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP,
                     shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each item, equal scores by id.

    Items are taken in sets of about ``shared_bytes``; each set is one pass over the documents.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    passes = -(-total // shared_bytes) or 1
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    result = None
    for turn in range(passes):
        own = Items.of(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toArrow())
        counted = saved(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _counted(own.names), "doc_id long, n_terms long, terms array<int>, times array<int>"))
        sums = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
        own.weigh(sums[0], sums[1] or 0, dict(holding.toArrow().to_pandas().itertuples(index=False)))
        names = documents.sparkSession.createDataFrame(
            list(enumerate(own.ids)), "item long, item_id long")
        found = (counted.where("doc_id is not null and size(terms) > 0")
                 .mapInArrow(_searched(documents.sparkSession.sparkContext.broadcast(own), top),
                             "item long, doc_id long, score long")
                 .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
                 .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        result = found if result is None else result.union(found)
    return result


def benchmark_rankings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 documents that come closest to each benchmark item."""
    return ranked_documents(read(spark, input_dir, "documents"), read(spark, input_dir, "benchmark"))
