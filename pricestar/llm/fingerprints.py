"""Document fingerprints from prefix polynomial hashes.

A prefix array of polynomial hashes modulo a prime gives the hash of any span of a text in
constant time.  It answers span equality, finds longest common extensions by binary search,
and yields the hashes of all spans of a fixed width, whose per-bin minima form the
fingerprint.  Likeness of two fingerprints estimates the share of common spans (Jaccard).
Null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm.arrow_text import mix
from pricestar.llm.tables import read

PRIME = (1 << 31) - 1
BASES = (1_000_003, 754_974_721 % PRIME)
#: Code points in each span that the fingerprint samples.
SPAN = 16
#: Bins of the fingerprint, two hexadecimal digits each.
BINS = 128
#: Documents in one ordered bucket, and the most buckets (their borders pass the driver).
BUCKET_ROWS, MAX_BUCKETS = 4_000, 20_000

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below 2**62 modulo the Mersenne prime, without division."""
    prime, bits = np.uint64(PRIME), np.uint64(31)
    values = (values & prime) + (values >> bits)
    values = (values & prime) + (values >> bits)
    return np.where(values >= prime, values - prime, values)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, grown by doubling."""
    if base not in _tables or len(_tables[base][0]) < size:
        made = []
        for root in (base, pow(base, -1, PRIME)):
            powers = np.ones(1, np.uint64)
            while len(powers) < size:
                step = np.uint64(pow(root, len(powers), PRIME))
                powers = np.concatenate([powers, _reduced(powers * step)])
            made.append(powers)
        _tables[base] = tuple(made)
    return _tables[base]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class PrefixHashes:
    """Prefix array of one text for one base."""

    def __init__(self, codes: np.ndarray, base: int = BASES[0]):
        self.size = len(codes)
        powers, self.inverse = _powers(base, self.size + 1)
        terms = _reduced((codes + np.uint64(1)) * powers[:self.size])
        self.prefix = np.zeros(self.size + 1, np.uint64)
        np.cumsum(terms, out=self.prefix[1:])
        self.prefix = _reduced(self.prefix)

    def span(self, start, end):
        """Hash of the span; equal spans have equal hashes wherever they stand."""
        difference = self.prefix[end] + np.uint64(PRIME) - self.prefix[start]
        return _reduced(np.atleast_1d(_reduced(np.atleast_1d(difference)) * self.inverse[start]))

    def all_spans(self, width: int) -> np.ndarray:
        count = self.size - width + 1
        difference = self.prefix[width:] + np.uint64(PRIME) - self.prefix[:count]
        return _reduced(_reduced(difference) * self.inverse[:count])


class SpanIndex:
    """Answers questions about spans of one text, with one prefix array for each base."""

    def __init__(self, text: str):
        self.hashes = [PrefixHashes(code_points(text), base) for base in BASES]
        self.size = self.hashes[0].size

    def equal(self, start: int, other: "SpanIndex", other_start: int, length: int) -> bool:
        """Whether the two spans of ``length`` code points are equal."""
        return all(a.span(start, start + length)[0] == b.span(other_start, other_start + length)[0]
                   for a, b in zip(self.hashes, other.hashes))

    def common_extension(self, start: int, other: "SpanIndex", other_start: int) -> int:
        """Length of the longest common run that begins at the two places."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str, span: int = SPAN, bins: int = BINS) -> str:
    """Hexadecimal fingerprint of a whole text; a text shorter than a span is one span."""
    if not text:
        return "00" * bins
    codes = code_points(text)
    hashes = mix(PrefixHashes(codes).all_spans(min(span, len(codes))))
    places = np.uint64(64 - int(bins - 1).bit_length())
    hashes = np.sort(hashes)  # the leading bits name the bin, so its minimum comes first
    first = np.searchsorted(hashes >> places, np.arange(bins + 1, dtype=np.uint64))
    filled = first[:-1] < first[1:]
    source = np.flatnonzero(filled)
    # An empty bin borrows from the next filled one, at a place that depends on the bin.
    lender = source[np.searchsorted(source, np.arange(bins)) % len(source)]
    values = mix(hashes[first[lender]] + np.where(filled, 0, np.arange(1, bins + 1)).astype(np.uint64))
    return (values & np.uint64(255)).astype(np.uint8).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of common spans of two fingerprints' texts, from 0 to 1."""
    if one == other:
        return 1.0
    same = np.frombuffer(bytes.fromhex(one), np.uint8) == np.frombuffer(bytes.fromhex(other), np.uint8)
    return max(0.0, float((same.mean() - 1 / 256) / (1 - 1 / 256)))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each document with its successor in ascending ``doc_id``.

    The first document follows the last.  Null ids come first; rows that share an id follow
    each other in the order of their texts' hashes.  Documents are dealt into ordered buckets,
    and each bucket also gets the first document of the next one, so texts move once.
    """
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    total = rows.count()
    buckets = max(1, min(MAX_BUCKETS, total // BUCKET_ROWS))
    borders = np.array(sorted(set(rows.agg(F.percentile_approx(
        "place", [i / buckets for i in range(1, buckets)] or [0.5], 10 * buckets)).first()[0] or [])),
        np.int64)

    @F.pandas_udf("int")
    def bucket(place):
        import pandas as pd

        return pd.Series(np.searchsorted(borders, place.to_numpy(), side="right"), dtype="int32")

    # At most one row per bucket: where each bucket begins, and which bucket stands before it.
    first = sorted(map(tuple, rows.groupBy(bucket("place").alias("bucket"))
                       .agg(F.min("place")).collect()))
    before = {place: first[i - 1][0] for i, (_, place) in enumerate(first)}

    @F.pandas_udf("array<int>")
    def copies(place):
        import pandas as pd

        own = np.searchsorted(borders, place.to_numpy(), side="right").tolist()
        return pd.Series([[b, before[p]] if p in before else [b] for b, p in zip(own, place.tolist())])

    dealt = (rows.select("*", F.posexplode(copies("place")).alias("guest", "bucket"))
             .repartition("bucket")
             .sortWithinPartitions("bucket", "guest", "place", F.xxhash64("text")))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, which waits for its successor
        for batch in batches:
            ids, texts, found = [], [], []
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "guest", "bucket"))):
                if held is not None and not held[2] and held[3] == row[3]:
                    ids.append(held[0])
                    texts.append(held[1])
                    found.append(row[1])
                held = row
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(found, pa.string())],
                names=["doc_id", "text", "next_text"])

    return dealt.mapInArrow(pair, "doc_id long, text string, next_text string")


def edited(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``other``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + other[:quarter]


def edit_likeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited version, and their likeness.

    ``common_prefix`` is the longest common extension of the document and its edited version
    from their beginnings.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = "", fingerprint("")  # the next document of one row is often the next row
        for batch in batches:
            out = []
            for doc, text, other in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                text, other = text or "", other or ""
                new = edited(text, other)
                own = last[1] if text == last[0] else fingerprint(text)
                changed, last = fingerprint(new), (other, fingerprint(other))
                shared = SpanIndex(text).common_extension(0, SpanIndex(new), 0)
                out.append((doc, len(text), hashlib.sha256(new.encode()).hexdigest(), own, changed,
                            likeness(own, changed), likeness(own, last[1]), shared))
            columns = list(zip(*out)) or [()] * 8
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
                     pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next", "common_prefix"])

    return with_next_text(read(spark, input_dir, "documents")).mapInArrow(
        score, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
               "edited_fingerprint string, near_edited double, near_next double, common_prefix long")
