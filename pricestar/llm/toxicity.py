"""Toxicity from a learned lexicon, tolerant matching and the words around each match.

The lexicon holds words, and word stems, that labelled toxic documents use and clean ones do
not.  It is stored as a trie; the trie intersected with Levenshtein automata gives one finite
automaton that reads every word once and accepts terms with up to one wrong letter.  A match
inside quotation marks or beside a reporting verb counts as quotation, not abuse.  Null text
counts as empty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm.arrow_text import spans
from pricestar.llm.tables import crc_bucket, labelled_sample, read, saved

#: Labelled documents that the lexicon and the weights are learned from.
SAMPLE = 10_000
#: Different surroundings in which toxic documents must use a term.
MIN_USES = 4
#: Shortest stem, and the shortest word that may be misspelled.
MIN_STEM, MIN_MISSPELLED = 3, 5
THRESHOLD = 0.5
#: Words on each side of a match that decide whether it is quoted.
WINDOW = 6
QUOTE_MARKS = "\"“”„«»"
REPORTING = ("said", "says", "called", "quoted", "wrote", "reported", "insult", "slur")

#: Matches by spelling (exact, near) and use (abuse, quotation), and weights they start from.
USES = ("exact_abuse", "exact_quotation", "near_abuse", "near_quotation")
PRIOR = np.array([3.0, 0.5, 1.5, 0.2, -3.0])


def lower_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts in a row, and each text's offset."""
    coded = [(text or "").lower().encode("utf-32-le", "surrogatepass") for text in texts]
    offsets = np.cumsum([0, *map(len, coded)]) // 4
    return np.frombuffer(b"".join(coded), "<u4"), offsets


def letters(codes: np.ndarray) -> np.ndarray:
    """Which code points belong to words: letters, not digits, punctuation or quotes."""
    latin = (codes >= 97) & (codes <= 122)
    other = (codes >= 0xC0) & (codes != 0xD7) & (codes != 0xF7)
    marks = ((codes >= 0x2000) & (codes <= 0x206F)) | ((codes >= 0x3000) & (codes <= 0x303F))
    return latin | (other & ~marks)


@dataclass
class Automaton:
    """Trie of terms with one allowed edit, as a table of states and letter classes.

    A term that ends in ``*`` is a stem and matches every word that begins with it exactly.
    ``outcome`` is 0 for no match, 1 for an exact and 2 for a near match.
    """

    terms: list[str]
    letter_class: dict[int, int] = field(default_factory=dict)

    def __post_init__(self):
        children: list[dict[int, int]] = [{}]
        ends: dict[int, bool] = {}  # node -> whether it is a stem
        loose = set()  # nodes on the way to a word that may be misspelled
        for term in self.terms:
            node, stem = 0, term.endswith("*")
            path = [0]
            for letter in term.rstrip("*"):
                kind = self.letter_class.setdefault(ord(letter), len(self.letter_class) + 1)
                if kind not in children[node]:
                    children[node][kind] = len(children)
                    children.append({})
                node = children[node][kind]
                path.append(node)
            ends[node] = ends.get(node, False) or stem
            if not stem and len(path) > MIN_MISSPELLED:
                loose.update(path)

        def closed(places):  # a missing letter moves down without reading
            more = {(child, 1) for node, edits in places if edits == 0
                    for child in children[node].values() if child in loose}
            return frozenset(places | {m for m in more if (m[0], 0) not in places})

        def step(places, kind):
            after = set()
            for node, edits in places:
                if kind in children[node] and (edits == 0 or children[node][kind] in loose):
                    after.add((children[node][kind], edits))
                if edits == 0 and node in loose:
                    after.add((node, 1))  # an extra letter
                    after.update((child, 1) for k, child in children[node].items()
                                 if k != kind and child in loose)  # a wrong letter
            return closed(after)

        matched = frozenset({"stem"})
        states = {frozenset(): 0, matched: 1, closed({(0, 0)}): 2}
        waiting = [closed({(0, 0)})]
        kinds = len(self.letter_class) + 1
        rows = {0: [0] * kinds, 1: [1] * kinds}
        while waiting:
            places = waiting.pop()
            row = []
            for kind in range(kinds):
                after = step(places, kind)
                if any(edits == 0 and ends.get(node) for node, edits in after):
                    after = matched
                if after not in states:
                    states[after] = len(states)
                    waiting.append(after)
                row.append(states[after])
            rows[states[places]] = row
        self.next = np.array([rows[i] for i in range(len(states))], np.int32)
        self.outcome = np.zeros(len(states), np.int8)
        for places, state in states.items():
            if places == matched:
                self.outcome[state] = 1
            elif found := [edits for node, edits in places if node in ends and not ends[node]]:
                self.outcome[state] = 1 + min(found)
        self.table = np.zeros(0x10000, np.int32)
        for code, kind in self.letter_class.items():
            self.table[min(code, 0xFFFF)] = kind

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Outcome for every word; all words advance letter by letter, and most drop out early."""
        state = np.full(len(starts), 2, np.int32)
        alive = np.flatnonzero(ends > starts)
        place = starts[alive]
        while len(alive):
            after = self.next[state[alive], self.table[np.minimum(codes[place], 0xFFFF)]]
            state[alive] = after
            place = place + 1
            going = (after > 1) & (place < ends[alive])
            alive, place = alive[going], place[going]
        return self.outcome[state]


@dataclass
class ToxicityModel:
    automaton: Automaton
    innocent: frozenset[str]
    weights: np.ndarray

    def uses(self, texts: list[str | None]) -> np.ndarray:
        """How often each text matches, by ``USES``."""
        codes, offsets = lower_codes(texts)
        starts, ends, first = spans(letters(codes), offsets)
        outcome = self.automaton.match(codes, starts, ends)
        counts = np.zeros((len(texts), len(USES)))
        for word in np.flatnonzero(outcome).tolist():
            a, b = int(starts[word]), int(ends[word])
            near = outcome[word] == 2
            if near and _string(codes[a:b]) in self.innocent:
                continue
            row = int(np.searchsorted(first, word, side="right")) - 1
            left, right = max(first[row], word - WINDOW), min(first[row + 1] - 1, word + WINDOW)
            before, after = _string(codes[starts[left]:a]), _string(codes[b:ends[right]])
            quoted = is_quoted(before, after)
            counts[row, 2 * near + quoted] += 1
        return counts

    def score(self, texts: list[str | None]) -> np.ndarray:
        return _chance(self.uses(texts), self.weights)


def _string(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def is_quoted(before: str, after: str) -> bool:
    """Whether the words around a match present it as somebody else's."""
    marked = any(m in before for m in QUOTE_MARKS) and any(m in after for m in QUOTE_MARKS)
    return marked or any(word in REPORTING for word in (before + " " + after).split())


def _chance(uses: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.log1p(uses) @ weights[:-1] + weights[-1])))


def fit_weights(uses: np.ndarray, target: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic weights by Newton's method, pulled towards ``PRIOR`` where examples are few."""
    inputs = np.column_stack([np.log1p(uses), np.ones(len(uses))])
    weights = PRIOR.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (target - chance) - pull * (weights - PRIOR)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + pull * np.eye(len(PRIOR))
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def choose_terms(words: dict[str, tuple[int, int]], toxic: int, clean: int) -> list[str]:
    """Words and stems (marked ``*``) that toxic documents use and clean ones do not.

    ``words`` gives for each word its numbers of toxic uses and clean documents.  Stems grow letter
    by letter while enough toxic documents share them; a stem that tells the classes apart goes
    on to the longer one that covers most of its uses.
    """
    level: dict[str, list[str]] = {"": [w for w in words if len(w) >= MIN_STEM]}
    terms: dict[str, int] = {}

    def support(members):
        return sum(words[w][0] for w in members), sum(words[w][1] for w in members)

    while level:
        deeper: dict[str, list[str]] = {}
        for stem, members in level.items():
            bad, good = support(members)
            if bad < MIN_USES:
                continue
            tells = len(stem) >= MIN_STEM and bad / toxic > 30 * (good + 0.5) / max(clean, 1)
            groups = defaultdict(list)
            for word in members:
                groups[word[:len(stem) + 1] if len(word) > len(stem) else stem + "$"].append(word)
            if tells:
                best = max(groups, key=lambda g: support(groups[g])[0])
                if support(groups[best])[0] < 0.8 * bad:
                    terms[stem + "*"] = bad
                elif best.endswith("$"):
                    terms[stem] = bad
                else:
                    deeper[best] = groups[best]
                continue
            if stem and stem in words:
                alone, other = words[stem]
                if alone >= MIN_USES and alone / toxic > 30 * (other + 0.5) / max(clean, 1):
                    terms[stem] = alone
            deeper.update((g, m) for g, m in groups.items() if not g.endswith("$"))
        level = deeper
    return sorted(terms, key=lambda t: (-terms[t], t))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of a text once, with the words beside its first use."""
    for batch in batches:
        for text, target in zip(batch["text"].to_pylist(), batch["target"].to_pylist()):
            codes, offsets = lower_codes([text])
            plain = np.where(letters(codes), codes, 32).astype("<u4")
            words = ["", *_string(plain).split(), ""]
            beside = {}
            for before, word, after in zip(words, words[1:], words[2:]):
                beside.setdefault(word, f"{before} {after}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(beside, pa.string()), pa.array(beside.values(), pa.string()),
                 pa.array([target] * len(beside), pa.int32())], names=["word", "beside", "target"])


def word_uses(rows: DataFrame) -> DataFrame:
    """``word, toxic, clean``: its different surroundings in toxic texts, and its clean texts.

    A passage that was copied into many toxic texts shows each of its words in one surrounding, so
    copies don't make their words toxic.
    """
    return (rows.mapInArrow(_distinct_words, "word string, beside string, target int")
            .groupBy("word", "beside").agg(F.max("target").alias("toxic"), F.count_if(F.col("target") == 0).alias("clean"))
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Lexicon, harmless look-alikes and weights from at most ``sample`` labelled documents."""
    rows = saved(labelled_sample(documents, labels, "toxic", sample))
    classes = {r["target"]: r["count"] for r in rows.groupBy("target").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    counted = word_uses(rows).toArrow()
    words = dict(zip(counted["word"].to_pylist(), zip(counted["toxic"].to_pylist(), counted["clean"].to_pylist())))
    automaton = Automaton(choose_terms(words, toxic, clean) if toxic else [])

    vocabulary = list(words)
    codes, offsets = lower_codes(vocabulary)
    near = np.flatnonzero(automaton.match(codes, offsets[:-1], offsets[1:]) == 2) if vocabulary else []
    innocent = frozenset(vocabulary[i] for i in near
                         if words[vocabulary[i]][1] * 5 * max(toxic, 1) > words[vocabulary[i]][0] * max(clean, 1))
    model = ToxicityModel(automaton, innocent, PRIOR)

    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = shared.value.uses(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["target"], pa.array(list(uses), pa.list_(pa.float64()))], names=["target", "uses"])

    found = rows.mapInArrow(measure, "target int, uses array<double>").toArrow()
    uses = np.array(found["uses"].to_pylist()).reshape(-1, len(USES))
    model.weights = fit_weights(uses, found["target"].to_numpy().astype(float))
    return model


def score(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score``, ``predicted`` and the matches by use; other columns stay."""
    made = ("score", "predicted", *USES)
    own = documents.drop(*made)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.slice(start, 200)
                uses = shared.value.uses(rows["text"].to_pylist())
                scores = _chance(uses, shared.value.weights)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                     *(pa.array(u.astype(np.int64)) for u in uses.T)], names=[*rows.schema.names, *made])

    schema = own.withColumns({"score": F.lit(0.0), "predicted": F.lit(0),
                              **{u: F.lit(0).cast("long") for u in USES}}).schema
    return own.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents, labels = read(spark, input_dir, "documents"), read(spark, input_dir, "labels")
    held_out = crc_bucket("doc_id", 5) == 0
    model = learn(documents, labels.where(~held_out))
    return (score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", *USES))
