"""Repeated strings, ranked search and hard negatives against brute force, on small odd tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricestar.llm import hard_negatives, ranked_search, repeats

WORDS = [a + b for a in ("ka", "Lo", "mi", "é", "日本") for b in ("", "ba", "Den", "7")]


def _table(spark, texts, ids=None):
    """Rows with columns whose names the operators also use."""
    rows = [(i, t, "old", "old") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept_bytes string, score string")


def _without_repeats(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        yield kept, len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum())


@pytest.mark.parametrize("length", [2, 12, 40])
@pytest.mark.parametrize("merged", ["true", "false"])  # without merging, equal strings meet partition borders
def test_each_repeated_string_goes(spark, length, merged):
    draw = random.Random(length)
    texts = ["".join(draw.choices("ab é", k=draw.randrange(200))) for _ in range(25)] + ["a" * 300, "ab" * 90, "", None]
    for _ in range(40):
        text = draw.choice(texts) or ""
        a, b = sorted(draw.choices(range(len(text) + 1), k=2))
        texts.append("".join(draw.choices("xyz", k=9)) + text[a:b] + "".join(draw.choices("xyz", k=9)))
    ids = [None if i == 3 else 5 if i in (5, 6) else i for i in range(len(texts))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    got = repeats.drop_repeats(_table(spark, texts, ids), length).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = list(_without_repeats([(t or "").encode() for t in texts], length))
    assert Counter((r.doc_id, bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans) for r in got) == Counter(
        (i, *w) for i, w in zip(ids, want))


def test_long_texts_are_compared_in_parts(spark):
    draw = random.Random(1)
    long = "".join(draw.choices("abcdefgh ", k=5 << 20))
    part = long[(2 << 20) - 300:(2 << 20) + 500]  # lies across the border of two parts
    rows = repeats.drop_repeats(_table(spark, [long, "x" + part]), 200).collect()
    assert sorted((r.n_removed, r.n_spans) for r in rows) == [(800, 1), (800, 1)]


def _ranking(texts, items, top):
    terms = lambda text: Counter(
        re.sub("[A-Z]+", lambda m: m[0].lower(), x)
        for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    held = [terms(t) for t in texts]
    count, total = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    found_in = Counter(t for h in held for t in h)
    for item, text in items:
        scores = []
        for i, own in enumerate(held):
            m = 75 + 25 * sum(own.values()) * count // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * found_in[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m)) for t, n in terms(text).items() if t in own)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("shared_bytes", [1 << 20, 1500])  # the second takes several passes
def test_ranking_equals_scoring_every_document(spark, shared_bytes):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(WORDS, [3 ** (i % 7) for i in range(len(WORDS))], k=draw.randrange(1, 60)))
             for _ in range(400)]
    texts += [texts[0]] * 40 + [None, "", " .!", "unknown"]
    items = [(i, " ".join(draw.choices(WORDS, k=draw.randrange(1, 9)))) for i in range(12)] + [(90, None), (91, "zz")]
    table = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = ranked_search.ranked_documents(_table(spark, texts), table, 7, shared_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(_ranking(texts, items, 7))


def test_hard_negatives_equal_scoring_every_pair(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 60, (4, 20))
    labels = draw.integers(0, 4, 300)
    vectors = (centres[labels] + draw.normal(0, 40, (300, 20)) + 25).astype(int)
    vectors[50:60] = vectors[50]  # ties
    rows = [(i, int(l), v.tolist()) for i, (l, v) in enumerate(zip(labels, vectors))]
    odd = [(None, 1, rows[0][2]), (900, None, rows[0][2]), (901, 1, None), (902, 1, [1, None]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>")
    want = []
    for a in range(0, 300, 9):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(300), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near[:3], 1)]
    for at_once in (1 << 17, 10):
        got = hard_negatives.hard_negatives(table, table.where("vec_id % 9 = 0"), anchors_at_once=at_once).collect()
        assert sorted(map(tuple, got)) == sorted(want) and want


def test_empty_tables_give_empty_results(spark):
    none = _table(spark, ["a"]).limit(0)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert repeats.drop_repeats(none).count() == 0
    assert ranked_search.ranked_documents(none, items).count() == 0
    assert ranked_search.ranked_documents(_table(spark, ["a"]), items.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(vectors, vectors).count() == 0
