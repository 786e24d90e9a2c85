"""Finding benchmark items inside documents, also when their letters were edited.

Every run of ``SEED`` bytes of a document is looked up among those of the items.  Where a
document holds an item, the runs that no edit touched lie at about the same distance from
the item's start, so places where enough of them agree are candidates.  Each candidate is
verified by its exact edit distance.  How many must agree follows from the edit limit; a run
that several items share counts less, for the item's own length as well as for what agrees.

Texts are compared as runs of letters and digits in lower case with one space between them,
so punctuation and case do not hide an item.  In scripts without spaces every character counts as a
word.  An item of fewer than ``MIN_WORDS`` words must occur unchanged, between the borders of words;
if it is shorter than ``SEED`` bytes too, it occurs anywhere by chance, and only a text that holds
nothing else is a leak.  Null texts and items hold no words.  Rows are judged one
by one, so repeated rows repeat.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm.arrow_text import blocks
from pricestar.llm.tables import read

MIN_WORDS = 5
#: Share of an item's characters that may be edited.
MAX_EDITS = 0.2
#: Bytes of a run that is looked up; one machine word.
SEED = 8
#: Runs that must agree, as a share of those that edits at the limit leave on average.
AGREEING = 0.3
#: Bytes by which the places of agreeing runs may differ inside one band.
BAND = 32
#: Bytes of items whose tables are shared with the tasks at once; more items take more passes.
SHARED_BYTES = 4 << 20
#: Agreeing runs that are counted at once.
COUNTED = 1 << 20

#: Letters of scripts that are written without spaces, from Thai to Khmer and from kana to Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def normal_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of texts as words with one space after each."""
    for first, _, data, offsets in blocks(pc.utf8_lower(column.fill_null(""))):
        inside = _WORD[data]
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        places = np.append(0, np.cumsum(kept))
        yield first, np.where(inside, data, np.uint8(32))[kept], places[offsets]


def seeds(data: np.ndarray) -> np.ndarray:
    """The ``SEED`` bytes from each place on, as one number."""
    count = max(len(data) - SEED + 1, 0)
    return np.ndarray((count,), "<u8", np.ascontiguousarray(data), strides=(1,)) if count else np.zeros(0, "<u8")


def slots(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 22)


def edit_distance(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    The columns of the distance matrix are kept as bits of two integers (Myers' algorithm).
    """
    if not item:
        return 0, 0
    places = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for i, letter in enumerate(text):
        same = places.get(letter, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        if score < best:
            best, end = score, i + 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~((same | down) | rise)), rise & (same | down)
    return best, end


@dataclass
class ItemTables:
    """Look-up tables of some benchmark items."""

    ids: list
    texts: list[str]
    max_edits: float = MAX_EDITS

    def __post_init__(self):
        self.spelled, values, items, places = [], [np.zeros(0, "<u8")], [], []
        for _, data, rows in normal_texts(pa.array(self.texts, pa.string())):
            for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                text = data[a:b].tobytes().decode().strip()
                own = seeds(np.frombuffer(text.encode(), np.uint8))
                values.append(own)
                items.append(np.full(len(own), len(self.spelled)))
                places.append(np.arange(len(own)))
                self.spelled.append(text)
        values = np.concatenate(values)
        order = np.argsort(values, kind="stable")
        self.items, self.places = (np.concatenate([np.zeros(0, np.int64), *x])[order] for x in (items, places))
        self.values, self.begins, self.counts = np.unique(values[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)  # quick test before the exact one
        self.maybe[slots(self.values)] = True
        self.allowed = [int(self.max_edits * len(text)) if text.count(" ") + len(_UNSPACED.findall(text)) + 1 >= MIN_WORDS
                        else 0 for text in self.spelled]
        self.tiny = defaultdict(list)
        for i, text in enumerate(self.spelled):
            if 0 < len(text.encode()) < SEED:
                self.tiny[text.encode()].append(i)
        self.sizes = np.array([len(text.encode()) for text in self.spelled], np.int64)
        self.weights = 1 / self.counts
        whole = np.bincount(self.items, np.repeat(self.weights, self.counts), len(self.spelled))
        self.needed = AGREEING * (1 - self.max_edits) ** SEED * whole

    def candidates(self, data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(row, item, place)``: where an item may begin, give or take a band."""
        found = seeds(data)
        at = np.flatnonzero(self.maybe[slots(found)]) if len(self.values) else np.zeros(0, np.int64)
        slot = np.minimum(np.searchsorted(self.values, found[at]), len(self.values) - 1)
        same = self.values[slot] == found[at] if len(at) else np.zeros(0, bool)
        at, slot = at[same], slot[same]
        if not len(at):
            return
        bands = (len(data) + int(self.sizes.max())) // BAND + 3
        uses = self.counts[slot]
        # Every place with every item that has its run, some at a time, as very many items may share one.
        counted = [], []
        total = np.cumsum(uses)
        cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], COUNTED)), len(at)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = uses[a:b]
            entry = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own - self.begins[slot[a:b]], own)
            band = (np.repeat(at[a:b], own) - self.places[entry] + int(self.sizes.max())) // BAND
            row = np.repeat(np.searchsorted(rows, at[a:b], side="right") - 1, own)
            keys, which = np.unique((self.items[entry] * len(rows) + row) * bands + band, return_inverse=True)
            counted[0].append(keys)
            counted[1].append(np.bincount(which, np.repeat(self.weights[slot[a:b]], own)))
        keys, which = np.unique(np.concatenate(counted[0]), return_inverse=True)
        agreeing = np.bincount(which, np.concatenate(counted[1]))
        # Runs on both sides of a border between bands count together.
        both = agreeing.copy()
        beside = keys[1:] == keys[:-1] + 1
        both[:-1] += np.where(beside, agreeing[1:], 0)
        own = keys // bands
        good = both >= self.needed[own // len(rows)] * (1 - 1e-9)
        # Of neighbouring bands the best one is enough, as its check reaches into the others.
        good[1:] &= ~(beside & (both[:-1] >= both[1:]))
        good[:-1] &= ~(beside & (both[1:] > both[:-1]))
        for key, pair in zip(keys[good].tolist(), own[good].tolist()):
            yield pair % len(rows), pair // len(rows), (key % bands + 1) * BAND - int(self.sizes.max())

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """``(row, item, edits)`` for each item that a text holds, with its fewest edits."""
        for first, data, rows in normal_texts(column):
            best: dict[tuple[int, int], int] = {}
            for row in np.flatnonzero(np.diff(rows) <= SEED + 1).tolist() if self.tiny else ():
                best |= {(row, item): 0 for item in self.tiny.get(data[rows[row]:rows[row + 1]].tobytes().strip(), ())}
            for row, item, place in self.candidates(data, rows):
                if best.get((row, item)) == 0:
                    continue
                text = self.spelled[item]
                allowed = self.allowed[item]
                slack = 2 * BAND + allowed * -(-int(self.sizes[item]) // len(text))  # in bytes, not letters
                a = max(int(rows[row]), place - slack)
                b = min(int(rows[row + 1]), place + int(self.sizes[item]) + slack)
                near = data[a:b].tobytes().decode(errors="ignore")
                if not allowed:
                    # Words at the borders of the part are whole only where the text ends too.
                    begin, end = " " * (a == int(rows[row])), " " * (b == int(rows[row + 1]))
                    if _UNSPACED.search(text) and text in near or f" {text} " in f"{begin}{near}{end}":
                        best[row, item] = 0
                    continue
                edits, _ = edit_distance(text, near)
                if edits <= allowed:
                    best[row, item] = min(edits, best.get((row, item), edits))
            for (row, item), edits in sorted(best.items()):
                yield first + row, item, edits


def find_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS,
               shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """``doc_id, item_id, edits, similarity``: each benchmark item that a document holds.

    The benchmark is taken in sets of about ``shared_bytes``; each set is one pass over the
    documents, so its size never limits what is found.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    passes = -(-total // shared_bytes) or 1
    context = documents.sparkSession.sparkContext
    found = None
    for turn in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toArrow()
        shared = context.broadcast(ItemTables(own["item_id"].to_pylist(), own["text"].to_pylist(), max_edits))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tables = shared.value
            for batch in batches:
                rows = list(tables.leaks(batch["text"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([r for r, _, _ in rows], pa.int64())),
                     pa.array([tables.ids[i] for _, i, _ in rows], pa.int64()),
                     pa.array([e for _, _, e in rows], pa.int32()),
                     pa.array([1 - e / len(tables.spelled[i]) for _, i, e in rows], pa.float64())],
                    names=["doc_id", "item_id", "edits", "similarity"])

        part = documents.select("doc_id", "text").mapInArrow(
            run, "doc_id long, item_id long, edits int, similarity double")
        found = part if found is None else found.union(part)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``documents`` that hold no benchmark item; all rows that share a leaking id go."""
    leaking = find_leaks(documents, benchmark, max_edits).select(F.col("doc_id").alias("_doc")).distinct()
    return documents.join(leaking, documents["doc_id"].eqNullSafe(F.col("_doc")), "left_anti")


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or lightly edited."""
    return find_leaks(read(spark, input_dir, "documents"), read(spark, input_dir, "benchmark"))
