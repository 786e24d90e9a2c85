"""Text operators against brute force and exact round trips, on small odd tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from pricestar.llm import (boosted_trees, decontamination, fingerprints, html_extraction, language_id,
                           line_dedup, ngram_join, quality, quotations, sentencepiece_codec, tables,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, score string, kept_text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("", "ba", "den", "rig")]


def _documents(spark, texts):
    """Rows with a column that some operators also make, which they replace."""
    return spark.createDataFrame([(i, t, "xx", "old", "old") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, one-word, repeated and very long texts, and a row without an id."""
    draw = random.Random(5)
    body = [" ".join(draw.choices(WORDS, k=60)) for _ in range(6)]
    rows = [None, "", " \n ", "ka", body[0], body[0], body[1] + " end", body[1], "x" * 200_000, "É  é ▁ 日本\n"]
    found = _documents(spark, rows)
    return found.union(found.limit(5)).union(
        spark.createDataFrame([(None, body[2], None, None, None), (None, None, None, None, None)], SCHEMA))


def test_one_pass_equals_encoding_then_decoding(odd):
    model = sentencepiece_codec.read_model()
    one = sentencepiece_codec.round_trip(odd, model)
    two = sentencepiece_codec.decode(sentencepiece_codec.encode(odd, model), model)
    assert one.exceptAll(two.select(*one.columns)).count() == 0 and one.count() == odd.count()


def _all_operators(documents):
    spark = documents.sparkSession
    items = spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
    model = sentencepiece_codec.read_model()
    bare = boosted_trees.fit(np.zeros((0, len(quality.STATISTICS))), np.zeros(0))
    mild = toxicity.ToxicityModel(toxicity.Automaton(["moron"]), frozenset(), toxicity.PRIOR)
    return {
        "lines": line_dedup.drop_common_lines(documents, 2),
        "join": ngram_join.similar_groups(documents),
        "leaks": decontamination.without_leaks(documents, items),
        "tokens": sentencepiece_codec.encode(documents, model),
        "language": language_id.identify(documents, None),
        "quality": quality.score(documents, bare),
        "toxicity": toxicity.score(documents, mild),
        "fingerprints": fingerprints.with_next_text(documents),
    }


def test_odd_rows_are_all_answered(odd):
    for name, result in _all_operators(odd).items():
        assert result.count() == odd.count(), name
        assert len(set(result.columns)) == len(result.columns), name


def test_empty_tables_give_empty_results(odd):
    for name, result in _all_operators(odd.limit(0)).items():
        assert result.count() == 0, name


def test_short_and_unspaced_items_are_found(spark):
    texts = ["So: what is  the CAPITAL? Paris.", "what is the capitalist", "東京は日本の首都であり人口が多い。はい", "yes", "yes, no",
             "東京は日本の首都であり人口も多い"]
    items = spark.createDataFrame([(1, "What is the capital?"), (2, "日本の首都であり人口が多い"), (3, "Yes!"), (4, "?")],
                                  "item_id long, text string")
    got = decontamination.find_leaks(_documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(0, 1, 0), (2, 2, 0), (3, 3, 0), (5, 2, 1)]


def test_leaks_equal_brute_force_when_items_share_a_template(spark):
    draw = random.Random(8)
    name = lambda: "".join(draw.choices("abcdefghijklmnop", k=9))
    spelled = [f"how many apples does {name()} have after {name()} gave away {name()}" for _ in range(60)]
    texts = [" ".join(draw.choices(WORDS, k=20) + [draw.choice(spelled)] + draw.choices(WORDS, k=20)) for _ in range(30)]
    texts = ["".join(draw.choice("xyz") if draw.random() < 0.06 else c for c in t) for t in texts]
    table = spark.createDataFrame(list(enumerate(spelled)), "item_id long, text string")
    want = {(i, j): edits for i, t in enumerate(texts) for j, item in enumerate(spelled)
            if (edits := decontamination.edit_distance(item, t)[0]) <= int(0.2 * len(item))}
    got = decontamination.find_leaks(_documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in got} == want and want


def test_common_lines_go_and_others_stay(spark):
    draw = random.Random(3)
    lines = ["Share this", " share THIS\t", "", " ", "É", "é", *WORDS]
    texts = ["\n".join(draw.choices(lines, k=draw.randrange(1, 14))) for _ in range(80)]
    key = lambda line: line.encode().strip().lower()
    seen = Counter(k for text in texts for k in {key(x) for x in text.split("\n")})
    got = line_dedup.drop_common_lines(_documents(spark, texts), 25).collect()
    for row in got:
        want = [x for x in texts[row.doc_id].split("\n") if not key(x) or seen[key(x)] < 25]
        assert row.kept_text == "\n".join(want)
        assert row.n_dropped == row.n_lines - len(want)


def test_first_occurrence_of_a_common_line_can_stay(spark):
    draw = random.Random(6)
    texts = ["\n".join(draw.choices([*WORDS[:8], "", " ka "], k=draw.randrange(1, 9))) for _ in range(60)]
    seen = Counter(k for text in texts for k in {x.strip() for x in text.split("\n")})
    met, want = set(), []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            key = line.strip()
            if not key or seen[key] < 20 or key not in met:
                kept.append(line)
            met.add(key)
        want.append("\n".join(kept))
    documents = _documents(spark, texts)
    # Rows that are equal count as one document and keep the line together.
    twice = documents.union(documents)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    for merged in ("true", "false"):  # without merging, the lines' places lie in several partitions
        spark.conf.set(coalesce, merged)
        got = line_dedup.drop_common_lines(twice, 20, keep_first=True).collect()
        spark.conf.unset(coalesce)
        assert sorted((r.doc_id, r.kept_text) for r in got) == sorted([*enumerate(want)] * 2)


def test_one_of_many_copies_stays_whole(spark):
    copies = _documents(spark, ["One line.\nAnother line."] * 30 + ["Something else.", ""])
    documents = copies.withColumn("source", F.lit("web")).withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.uncommon_lines(spark, documents, "")
    got = corpus_pipeline.one_of_each_group(spark, kept, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [
        (0, "One line.\nAnother line."), (30, "Something else."), (31, "")]


def test_hot_groups_join_like_others(spark, monkeypatch):
    draw = random.Random(3)
    body = draw.choices(WORDS, k=80)
    near = [" ".join(body[:i] + ["odd"] + body[i + 1:]) for i in range(12)]
    texts = [" ".join(body)] * 9 + near + [None, "", " "] + [" ".join(draw.choices(WORDS, k=40)) for _ in range(5)] * 2
    documents = _documents(spark, texts)
    usual = sorted(map(tuple, ngram_join.similar_groups(documents).collect()))
    monkeypatch.setattr(tables, "HOT_ROWS", 2)
    assert sorted(map(tuple, ngram_join.similar_groups(documents, part_rows=6).collect())) == usual
    assert {component for doc_id, _, component in usual if doc_id < 21} == {0}


def test_similar_groups_match_all_pairs(spark):
    draw = random.Random(9)
    texts = []
    for _ in range(12):
        words = draw.choices([a + b for a in WORDS for b in WORDS], k=draw.randrange(3, 60))
        for _ in range(5):
            copy = list(words)
            copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or {tuple(w)})
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    documents = _documents(spark, texts)
    for part_rows in (3_000, 2):  # small parts also take the way for large blocks
        got = ngram_join.similar_groups(documents, 4, 85, part_rows).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
            i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_leaks_survive_case_punctuation_and_small_edits(spark):
    draw = random.Random(1)
    words = [a + b for a in WORDS for b in WORDS]
    item = draw.choices(words, k=30)
    filler = " ".join(draw.choices(words, k=200))
    edited = item[:10] + ["new"] + item[11:]
    texts = [f"{filler} {' '.join(item)} {filler}", f"{filler} {'!! '.join(item).upper()}",
             f"{filler} {' '.join(edited)} {filler}", filler, None]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string")
    got = decontamination.find_leaks(_documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in got} == {(0, 7, False), (1, 7, False), (2, 7, True)}


def test_leaks_survive_letter_edits_up_to_the_limit():
    draw = random.Random(7)
    words = [a + b for a in WORDS for b in WORDS]
    items = [" ".join(draw.choices(words, k=40)) for _ in range(50)]
    tables = decontamination.ItemTables(list(range(50)), items)
    for share in (0.05, 0.1, 0.15, 0.2):
        texts = []
        for item in items:
            letters = list(item)
            for place in draw.sample(range(len(item)), int(share * len(item))):
                letters[place] = draw.choice(["", "x", letters[place] + "y"])
            texts.append(" ".join([*draw.choices(words, k=50), "".join(letters), *draw.choices(words, k=50)]))
        found = {(row, item) for row, item, _ in tables.leaks(pa.array(texts))}
        assert len(found & {(i, i) for i in range(50)}) >= 49, share


def test_edit_distance_equals_the_full_matrix():
    draw = random.Random(4)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randrange(k, 12))) for k in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[-1] + 1))
            row = new
        assert decontamination.edit_distance(item, text)[0] == min(row)


def test_word_table_equals_the_library():
    model = sentencepiece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    table, draw = sentencepiece_codec.WordTable(model, max_bytes=50 * sentencepiece_codec.ENTRY_BYTES), random.Random(2)
    texts = ["".join(draw.choices(["a", " ", "  ", "the", "▁", "\n", "é", "日", "<s>"], k=draw.randrange(12)))
             for _ in range(2_000)]
    for start in range(0, len(texts), 50):
        for text, packed in zip(texts[start:start + 50], table.encode(texts[start:start + 50])):
            ids = library.encode(text, add_bos=True, add_eos=True)
            assert np.frombuffer(packed, "<u4").tolist() == ids
            assert table.decode(packed) == library.decode(ids)


def test_prefix_hashes_find_common_extensions():
    draw = random.Random(8)
    for _ in range(100):
        one, other = ("".join(draw.choices("ab", k=draw.randrange(1, 40))) for _ in range(2))
        a, b = draw.randrange(len(one)), draw.randrange(len(other))
        want = 0
        while a + want < len(one) and b + want < len(other) and one[a + want] == other[b + want]:
            want += 1
        index = fingerprints.SpanIndex(one), fingerprints.SpanIndex(other)
        assert index[0].common_extension(a, index[1], b) == want
    text = " ".join(draw.choices(WORDS, k=500))
    own = fingerprints.fingerprint(text)
    near = fingerprints.likeness(own, fingerprints.fingerprint(text[:-50]))
    assert near > 0.8 > 0.2 > fingerprints.likeness(own, fingerprints.fingerprint(text[::-1]))


def test_terms_match_with_one_wrong_letter():
    found = toxicity.Automaton(["moron", "chll*"])
    words = {"moron": 1, "morom": 2, "mooron": 2, "oron": 2, "mron": 2, "morons": 2, "mormon": 2, "maron": 2,
             "marom": 0, "chlla": 1, "chll": 1, "chla": 0, "more": 0, "": 0}
    codes, offsets = toxicity.lower_codes(list(words))
    assert dict(zip(words, found.match(codes, offsets[:-1], offsets[1:]).tolist())) == words
    assert toxicity.is_quoted('she "', '" again') and not toxicity.is_quoted("you ", " again")


def test_article_text_without_its_surroundings():
    page = """<title>T</title><nav><a href=x>Home</a></nav><div class="ad">Buy this now</div><article>
      <h1>Head &amp; more</h1><p>One<b> two</b>&nbsp;three<p>Short.</p><form>Your mail</form>
      <div class="comments"><p>First!</p></div></article><script>"</p>"</script><footer>Legal</footer>"""
    assert html_extraction.main_text(page) == "Head & more\nOne two three\nShort."
    assert html_extraction.main_text(None) == ""


def test_what_surrounds_the_article_is_no_side_element():
    article = "<article class='post tag-social'><h1>Head</h1><p>One two three.</p></article>"
    comments = "<div class='comments'><article><p>First!</p></article></div>"
    for page in ("<body class='single has-sidebar'>%s%s</body>", "<form><nav>Home</nav>%s%s</form>",
                 "<main class='with-sidebar'><div class='has-sidebar'>%s</div>%s</main>"):
        assert html_extraction.main_text(page % (article, comments)) == "Head\nOne two three."
    text = "word " * 40 + "end."
    assert html_extraction.main_text(f"<form><nav>Home</nav><div><p>{text}</p></div></form>") == text


def test_a_marked_paragraph_ends_before_the_next_block():
    page = """<article><p class="ad">Buy</p><p>One.</p><p class="ad">Buy<p>Two.<p class="ad">Buy
      <div>Three.</div><p class="ad">Buy<hr>Four.<p>Five.</article>"""
    assert html_extraction.main_text(page) == "One.\nTwo.\nThree.\nFour.\nFive."


def test_lists_of_links_inside_an_article_go():
    page = """<nav><a href=a>Home</a></nav><article><h1><a href=b>Head</a></h1><p>One two three.</p>
      <ul><li><a href=c>More</a><li><a href=d>And more</a><li><a href=e>Most</a></ul><p>Four five.</p>
      <p><a href=f>The source</a></p></article><footer><a href=g>Legal</a></footer>"""
    assert html_extraction.main_text(page) == "Head\nOne two three.\nFour five.\nThe source"


def test_nothing_inside_an_article_is_taken_for_a_menu_by_mistake():
    article = "<nav><a href=a>Home</a></nav><article><h1>Head</h1>%s<p>One two three four.</p></article>"
    for part, kept in (
            ('<p>With <svg viewBox="0 0 1 1"/> icon</p><svg/><p>Two</p>', "With icon\nTwo\n"),
            ("<p><a href=b>The first source</a></p><p><a href=c>The second</a></p>", "The first source\nThe second\n"),
            ('<div class="post-header">Standfirst</div>', "Standfirst\n"),
            ('<section class="comments-on-law"><p>The law</p></section>', "The law\n"),
            ('<div class="ad-slot">Buy</div><div class="post-comments">First!</div><svg><text>x</text></svg>', "")):
        assert html_extraction.main_text(article % part) == f"Head\n{kept}One two three four."


def test_quotes_link_to_the_message_they_come_from(spark):
    # Mail made up for the test.
    rows = [(1, 0, "a", "Shall we meet?"), (1, 1, "b", "> shall  we meet?\nYes, at noon."),
            (1, 2, "a", ">> Shall we meet?\n> Yes, at noon.\nGood."), (1, 3, "b", "> Never said\nWhat?"),
            (2, 0, "a", None), (None, None, "a", "> x"), (2, 0, "a", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = quotations.reply_ordered(messages).where("conv_id = 1").collect()
    assert [(r.turn, r.text, r.reply_to, r.depth) for r in got] == [
        (0, "Shall we meet?", None, 0), (3, "What?", None, 0), (1, "Yes, at noon.", 0, 1), (2, "Good.", 1, 2)]
    assert quotations.reply_ordered(messages).count() == len(rows)


def test_quoted_parts_link_to_their_message(spark):
    # Mail made up for the test.
    rows = [(1, 0, "a", "Hello,\nShall we meet?\n\nBring the long\nlist of names."),
            (1, 1, "b", "> Shall we meet?\nYes.\n> Bring the\n> long list of names.\nI will."),
            (1, 2, "a", "> I will.\nGood."), (1, 3, "b", "> Hello,\n> Never said\nWhat?")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = quotations.link_quotations(messages).orderBy("turn").collect()
    assert [(r.text, r.reply_to, r.depth, r.quoted_passages, r.linked_passages) for r in got] == [
        (rows[0][3], None, 0, 0, 0), ("Yes.\nI will.", 0, 1, 2, 2), ("Good.", 1, 2, 1, 1), ("What?", 0, 1, 1, 1)]


def test_long_alternating_messages_are_split_once(spark):
    # Mail made up for the test.
    text = "\n".join(f"> asked {i}\nanswer {i}" for i in range(25_000))
    rows = [(1, 0, "a", "asked 7"), (1, 1, "b", text)]
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    last = got.where("turn = 1").first()
    assert (last.reply_to, last.quoted_passages, last.linked_passages) == (0, 25_000, 1)
    assert last.text.split("\n") == [f"answer {i}" for i in range(25_000)]


def test_texts_without_spaces_leave_the_word_table_small():
    model = sentencepiece_codec.read_model()
    table, library = (sentencepiece_codec.WordTable(model, 20_000),
                      sentencepiece.SentencePieceProcessor(model_proto=model))
    draw = random.Random(9)
    for _ in range(30):
        texts = ["".join(draw.choices("abcdé日", k=2_000)), " ".join(draw.choices(WORDS, k=50)) + f" {draw.random()}"]
        assert [np.frombuffer(x, "<u4").tolist() for x in table.encode(texts)] == library.encode(
            texts, add_bos=True, add_eos=True)
        assert table.held <= 40_000 and all(len(word) <= sentencepiece_codec.LONG_WORD for word in table.words)


def test_edited_texts_come_from_the_next_document(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    ids = sorted(texts)
    got = {r.doc_id: r for r in fingerprints.edit_likeness(spark, folder).collect()}
    assert sorted(got) == ids
    for doc, after in zip(ids, ids[1:] + ids[:1]):
        text, other, row = texts[doc] or "", texts[after] or "", got[doc]
        cut = len(text) // 4
        new = text[:len(text) - cut] + other[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(new.encode()).hexdigest())
        assert row.fingerprint == fingerprints.fingerprint(text) and row.edited_fingerprint == fingerprints.fingerprint(new)
        assert (row.near_next == 1) >= (text == other) and 0 <= row.near_next <= 1
    alike = [r.near_edited for r in got.values() if r.n_chars > 400]
    assert sum(alike) / len(alike) > 0.5 > sum(r.near_next for r in got.values()) / len(got)


def test_classifiers_tell_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known = documents.select("doc_id", "lang").join(labels, "doc_id", "left")
    for made, right in ((language_id.predicted_languages, F.col("lang_pred") == F.col("lang")),
                        (quality.quality_scores, F.col("predicted") == F.col("quality")),
                        (toxicity.toxicity_scores, F.col("predicted") == F.col("toxic"))):
        share = made(spark, folder).where("held_out").join(known, "doc_id").agg(F.avg(right.cast("int")))
        assert share.first()[0] > 0.93


def test_language_sample_is_even_and_bounded(spark):
    # Made-up texts: one language holds most rows.
    documents = spark.range(6000).selectExpr(
        "id as doc_id", "case when id % 100 = 0 then 'b' when id % 100 = 1 then 'c' else 'a' end as lang",
        "concat('text ', id) as text")
    counts = {r["lang"]: r["count"] for r in language_id.labelled_texts(documents, 50).groupBy("lang").count().collect()}
    assert counts == {"a": 50, "b": 50, "c": 50}
    assert language_id.labelled_texts(documents, 50, most=30).count() == 30


def test_language_weights_are_the_same_from_either_system():
    random = np.random.default_rng(5)
    inputs = random.random((40, 30)).astype(np.float32)
    labels = ["a" if row[0] > row[1] else "b" for row in inputs]
    wide = np.hstack([inputs, np.zeros((40, 30), np.float32)])  # empty features change nothing
    tall, dual = language_id.fit(inputs, labels), language_id.fit(wide, labels)
    assert np.allclose(tall.weights[:30], dual.weights[:30], atol=1e-3)


def test_long_near_copies_are_compared_in_several_parts(spark):
    random = np.random.default_rng(9)
    base = [f"w{i}" for i in random.integers(0, 10**6, 9_000)]
    texts = []
    for i in range(12):  # each copy has words of its own
        words = list(base)
        words[100 * i] = f"own{i}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame([*enumerate(texts), (50, "quite another text with some words")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(rows, part_rows=9).collect()}
    assert found == {**{i: 0 for i in range(12)}, 50: 50}


def test_lexicon_has_no_size_limit_and_copies_do_not_fill_it(spark):
    # Made-up words: 300 insults in ever new surroundings, and one passage in many copies.
    insults = [f"q{chr(97 + i // 26)}{chr(97 + i % 26)}zz" for i in range(300)]
    toxic = [" ".join(f"w{chr(97 + use)}{word} {word}" for word in insults) for use in range(5)]
    rows = ([(text, 1) for text in toxic] + [("copied passage everywhere", 1)] * 20 + [("some clean words", 0)] * 400)
    words = {r.word: (r.toxic, r.clean) for r in toxicity.word_uses(
        spark.createDataFrame(rows, "text string, target int")).collect()}
    assert words["passage"] == (1, 0) and words["clean"] == (0, 400) and words[insults[0]] == (5, 0)
    terms = toxicity.choose_terms(words, 25, 400)
    matched = toxicity.Automaton(terms)
    codes, offsets = toxicity.lower_codes([*insults, "passage", "clean"])
    assert (matched.match(codes, offsets[:-1], offsets[1:]) == 1).tolist() == [True] * 300 + [False] * 2
