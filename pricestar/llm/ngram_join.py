"""Jaccard join of documents' word n-gram sets with a prefix tree.

Sets are ordered globally, frequent n-grams first, and stored in a trie, so sets that begin
alike share one path.  A traversal carries the overlaps of many probing sets at once: each
shared path is counted once, and probes leave a subtree as soon as the n-grams that remain
cannot reach the threshold.

Documents with equal sets are joined first and take part once.  The others are dealt into
blocks: two sets come into one block when one of several min-hash keys agrees, which a pair at
the threshold misses with probability ``MISS``.  Blocks have no cap: a large one is cut into
parts, and sets that its parts leave apart are compared with every part.

Words are separated by ASCII white space, with A-Z lower-cased.  A text with fewer words than
``size`` has one n-gram, and one without words has none and links with nothing.  Null text
counts as empty.  Rows that share a ``doc_id`` are one document; rows without a ``doc_id``
take part, and a component of such rows alone has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm.arrow_text import blocks, shingles, word_hashes
from pricestar.llm.components import connected_components
from pricestar.llm.tables import look_up, read, saved

#: Words in an n-gram and percent of common n-grams that link two documents.
SIZE, PERCENT = 5, 80
#: Min-hashes in a key, and the chance that a linked pair shares no key.
KEY_HASHES, MISS = 4, 1e-9
#: Sets in one part of a block, and the n-grams that one set may have on average; a longer text
#: counts as several sets, so that parts are bounded in bytes.
PART_ROWS, PART_NGRAMS = 3_000, 2_000
#: About how many sets of a large block are compared with all its parts first.
SAMPLE_ROWS = 50


def ngram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each whole text."""
    for _, _, data, offsets in blocks(column):
        yield from shingles(*word_hashes(data, offsets), size)


def set_digest(ngrams: np.ndarray) -> int:
    """A 64-bit number that stands for the whole set."""
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


def linked(common, one, other, percent: int):
    """Whether sets of the given sizes with ``common`` shared members reach the threshold."""
    return (100 * common >= percent * (one + other - common)) & (common > 0)


def join_sets(sets: list[np.ndarray], percent: int, probes_at_once: int = 256) -> np.ndarray:
    """For each set the index of the first set it is linked with, directly or through others."""
    count = len(sets)
    root = np.arange(count)
    if count < 2:
        return root
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(members, kind="stable")
    fresh = np.append(True, np.diff(members[order].view(np.int64)) != 0)
    group = np.cumsum(fresh) - 1
    uses = np.bincount(group)
    # N-grams of a single set cannot be shared; the rest get their place in the global order.
    place = np.full(len(uses), -1)
    by_use = np.argsort(-uses, kind="stable")[:int((uses > 1).sum())]
    place[by_use] = np.arange(len(by_use))
    spot = np.empty(len(members), np.int64)
    spot[order] = place[group]
    shared = spot >= 0
    owner, spot = owner[shared], spot[shared]
    order = np.lexsort((spot, owner))
    bounds = np.searchsorted(owner, np.arange(count + 1))
    spot = spot[order].astype(">u4")
    paths = [spot[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    rank = sorted(range(count), key=lambda i: paths[i].tobytes())  # trie order: depth first
    paths, sizes = [paths[i] for i in rank], sizes[rank]
    lengths = np.array([len(p) for p in paths])
    forks = np.zeros(count, np.int64)  # letters that each path shares with the one before it
    for i in range(1, count):
        n = min(lengths[i - 1], lengths[i])
        differ = np.flatnonzero(paths[i - 1][:n] != paths[i][:n])
        forks[i] = differ[0] if len(differ) else n

    for begin in range(0, count, probes_at_once):
        probes = np.arange(begin, min(begin + probes_at_once, count))
        holds = np.zeros((len(by_use), len(probes)), np.uint8)
        for column, probe in enumerate(probes):
            holds[paths[probe].astype(np.int64), column] = 1
        # A node is a run of paths that agree so far: first, last, depth, probes, overlaps.
        waiting = [(begin, count, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while waiting:
            first, last, depth, active, common = waiting.pop()
            end = int(forks[first + 1:last].min()) if last - first > 1 else int(lengths[first])
            if end > depth:
                step = paths[first][depth:end].astype(np.int64)
                rows = holds[step] if len(active) == len(probes) else holds[np.ix_(step, active)]
                common = common + rows.sum(axis=0, dtype=np.int64)
            # Pairs are met once, from the earlier set; then bound what the subtree can add.
            most = common + np.minimum(lengths[first:last].max() - end, lengths[probes[active]] - common)
            keep = (probes[active] < last - 1) & linked(most, sizes[probes[active]],
                                                        np.maximum(sizes[first:last].min(), most), percent)
            active, common = active[keep], common[keep]
            if not len(active):
                continue
            while first < last and lengths[first] == end:  # sets that end here
                mates = probes[active[(probes[active] < first) & linked(
                    common, sizes[probes[active]], sizes[first], percent)]]
                if len(mates):
                    joined = np.append(root[mates], root[first])
                    root[np.isin(root, joined)] = joined.min()
                first += 1
            if first < last:
                cuts = [first, *(first + 1 + np.flatnonzero(forks[first + 1:last] == end)).tolist(), last]
                waiting.extend((a, b, end, active, common) for a, b in zip(cuts, cuts[1:]))

    back = np.empty(count, np.int64)
    back[rank] = np.array(rank)[root]
    return back


def describe(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, ngrams, node, keys``: set size, set digest and min-hash keys of every row."""
    keys = ceil(log(MISS) / log(1 - (percent / 100) ** KEY_HASHES))
    random = np.random.default_rng(11)
    flips, factors = random.integers(1 << 20, 1 << 32, (2, keys * KEY_HASHES, 1), np.uint64).astype(np.uint32)
    factors |= np.uint32(1)

    def min_hashes(ngrams: np.ndarray) -> np.ndarray:
        high = (ngrams >> np.uint64(32)).astype(np.uint32)
        return np.min([((high[i:i + 4096] ^ flips) * factors).min(axis=1)
                       for i in range(0, len(high), 4096)], axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, found = [], [], []
            for ngrams in ngram_sets(batch["text"], size):
                counts.append(len(ngrams))
                if not len(ngrams):
                    nodes.append(None)
                    found.append(None)
                    continue
                nodes.append(set_digest(ngrams))
                found.append([xxhash.xxh3_64_intdigest(part.tobytes(), seed=i) - (1 << 63)
                              for i, part in enumerate(min_hashes(ngrams).reshape(keys, KEY_HASHES))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "ngrams", "node", "keys"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ngrams long, node long, keys array<long>")


def _joined(size: int, percent: int):
    """Joins the sets of one part; returns ``a, b`` pairs that span each linked group."""
    def run(table: pa.Table) -> pa.Table:
        nodes, sets = {}, []
        wanted = table["node"].to_pylist()
        for expected, ngrams in zip(wanted, ngram_sets(table["text"], size)):
            # Rows that share an id may hold another text than the one that is meant.
            if expected not in nodes and len(ngrams) and set_digest(ngrams) == expected:
                nodes[expected] = len(sets)
                sets.append(ngrams)
        names, root = list(nodes), join_sets(sets, percent)
        return pa.table({"a": pa.array(names, pa.int64()),
                         "b": pa.array([names[i] for i in root], pa.int64())})

    return run


def similar_groups(documents: DataFrame, size: int = SIZE, percent: int = PERCENT,
                   part_rows: int = PART_ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included.
    """
    rows = saved(describe(documents, size, percent))
    uses = F.count(F.lit(1)).alias("uses")
    nodes = saved(rows.where("node is not null").groupBy("node")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), uses,
                       F.greatest(F.lit(1.0), F.max("ngrams") / PART_NGRAMS).alias("weight")))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("other"), uses)
              .where("b != other").drop("other"))
    # A set may meet another partner under each key; joining them all to the least one keeps the
    # groups and leaves about one edge for each set.
    partners = look_up(keyed, shared, "key").groupBy("node").agg(F.collect_set("b").alias("partners"))
    block = connected_components(partners.select(
        F.explode(F.array_append("partners", F.col("node"))).alias("a"),
        F.array_min("partners").alias("b")).distinct())

    # Each block in parts of bounded size; nearly all blocks are one part.
    members = saved(nodes.select("node", "doc_id", "weight").join(block, "node"))
    parts = members.groupBy("root").agg(F.ceil(F.sum("weight") / part_rows).alias("parts"), uses)
    placed = saved(
        look_up(members, parts, "root")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts")))
    texts = documents.select(F.col("doc_id").alias("_doc"), "text")

    def compare(members: DataFrame) -> DataFrame:
        found = members.join(texts, F.col("doc_id").eqNullSafe(F.col("_doc")))
        return (found.select("root", "part", "turn", "node", "text").groupBy("root", "part", "turn")
                .applyInArrow(_joined(size, percent), "a long, b long"))

    links = saved(compare(placed.withColumn("turn", F.lit(0))))
    if placed.where("parts > 1").limit(1).count():
        links = _between_parts(placed, links, compare, part_rows)
    joined = connected_components(links)
    grouped = saved(nodes.select("node", "doc_id", F.col("uses").alias("copies")).join(joined, "node", "left")
                    .withColumn("root", F.coalesce("root", "node")))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"), uses)
    components = look_up(grouped, least, "root").select("node", "component_id", F.col("copies").alias("uses"))
    counted = rows.select("doc_id", F.col("ngrams").alias("n_shingles"), "node")
    alone = counted.where("node is null").withColumn("component_id", F.col("doc_id"))
    return (look_up(counted.where("node is not null"), components, "node").unionByName(alone)
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _between_parts(placed: DataFrame, links: DataFrame, compare, part_rows: int) -> DataFrame:
    """``links`` with those between the parts of large blocks.

    A sample of each large block is compared with all its parts, which joins most of a group of
    near copies.  Sets outside the block's largest group are then compared with every part; pairs
    inside one group need no comparison.
    """
    large = placed.where("parts > 1")

    def against_all(chosen: DataFrame, turns) -> DataFrame:
        visitors = (chosen.withColumn("turn", F.pmod(F.xxhash64(F.lit(1), "node"), turns))
                    .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                    .select("root", "part", "turn", "node", "doc_id"))
        turn = visitors.select("root", "part", "turn").distinct()
        hosts = large.select("root", "part", "node", "doc_id").join(turn, ["root", "part"])
        return compare(visitors.unionByName(hosts).distinct())

    sample = large.where(F.pmod(F.xxhash64(F.lit(2), "node"), F.col("parts") * part_rows) < SAMPLE_ROWS)
    links = saved(links.union(against_all(sample, F.lit(1))))
    groups = large.join(connected_components(links).withColumnRenamed("root", "group"), "node")
    sizes = groups.groupBy("root", "group").count()
    largest = sizes.groupBy("root").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    apart = saved(groups.join(largest, "root").where("group != largest").drop("group", "largest"))
    chunks = apart.groupBy("root").agg(F.ceil(F.sum("weight") / part_rows).alias("chunks"))
    return saved(links.union(against_all(apart.join(chunks, "root"), F.col("chunks"))))


def linked_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word n-grams."""
    return similar_groups(read(spark, input_dir, "documents"), size=4, percent=85)
