"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  Each block is described by its own and its
neighbours' word counts and link densities and by the kind of element around it; a decision
tree trained on ``LABELLED_BLOCKS`` keeps the blocks of the article.  What surrounds the article
or the whole page is never taken for a menu or the like, whatever its names say.  Scripts, styles, forms'
controls, comments and the head never become text.  Null html is an empty page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricestar.llm.tables import read

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div
dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav
ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never text.
SILENT_TAGS = "script style head template noscript textarea select button svg iframe object title"
#: Elements, and words in class, id or role, that surround what is not the article.
SIDE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
_SIDE = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|disclaimer|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"popup|promo|related|replies|share|sidebar|social|sponsored|subscribe|toolbar|widget)")
SIDE_WORDS = re.compile(r"(?:^|[\s_-])" + _SIDE + r"(?=$|[\s_-])", re.I)
#: The same for elements inside the article: there a name that only contains such a word, like
#: ``post-header`` or ``comments-on-law``, is the article's own.
OWN_SIDE_WORDS = re.compile(r"(?:^|\s)(?:(?:article|page|post|site|user|reader)[_-])?" + _SIDE
                            + r"(?:[_-](?:area|block|box|container|form|item|links?|list|section|slot|unit|wrapper))?"
                            r"(?=$|\s)", re.I)
OWN_HEADERS = re.compile(r"(?:^|\s)(?:[\w-]*[_-])?header(?=$|\s)", re.I)
#: Elements that hold running text, where a link is no entry of a menu.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote".split())
MAIN_TAGS = frozenset(("article", "main"))
PAGE_TAGS = frozenset(("html", "body"))
#: A side element inside others is this many times less likely, per element, to hold the article.
SIDE_ODDS = 4
#: Share of the words that an element holds if it surrounds a page that marks no article.
PAGE_SHARE = 0.8
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<(" + "|".join(SILENT_TAGS.split()) + r")(?=[\s>/])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)", re.I | re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after",
            "link_density_after", "in_side", "place")

#: Values of ``place``: in a marked article, on a page that marks none, outside the marked one.
INSIDE, UNMARKED, OUTSIDE = 1, 0, -1

#: Hand-labelled blocks: values in the order of ``FEATURES``, then 1 for article text.
LABELLED_BLOCKS = (
    # articles marked as such: headings, long, short and one-word paragraphs, linked sources
    (12, 0.0, 8, 0.0, 90, 0.0, 0, 1, 1), (90, 0.0, 12, 0.0, 40, 0.0, 0, 1, 1),
    (1, 0.0, 60, 0.0, 80, 0.0, 0, 1, 1), (3, 0.0, 5, 0.0, 2, 0.0, 0, 1, 1),
    (25, 0.3, 60, 0.0, 30, 0.0, 0, 1, 1), (4, 1.0, 50, 0.0, 40, 0.1, 0, 1, 1),
    (14, 0.0, 70, 0.0, 12, 0.1, 0, 1, 1), (6, 0.0, 1, 1.0, 20, 0.0, 0, 1, 1),
    # a linked heading or source, and lines beside links, which are text here but not elsewhere
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 1, 1), (12, 0.9, 60, 0.0, 40, 0.0, 0, 1, 1),
    (6, 1.0, 0, 0.0, 50, 0.0, 0, 1, 1), (5, 1.0, 70, 0.0, 0, 0.0, 0, 1, 1),
    (30, 0.0, 5, 0.2, 60, 0.0, 0, 1, 1), (6, 0.0, 90, 0.0, 4, 1.0, 0, 1, 1),
    (40, 0.1, 3, 1.0, 50, 0.0, 0, 1, 1), (70, 0.1, 80, 0.0, 0, 0.0, 0, 1, 1),
    # lists of links inside the article: their first, middle and last lines
    (3, 1.0, 50, 0.0, 2, 1.0, 0, 1, 0), (4, 1.0, 0, 0.0, 3, 1.0, 0, 1, 0),
    (2, 1.0, 1, 1.0, 3, 1.0, 0, 1, 0), (3, 1.0, 3, 1.0, 3, 1.0, 0, 1, 0),
    (30, 0.8, 10, 0.9, 5, 1.0, 0, 1, 0), (5, 0.6, 4, 0.8, 6, 0.5, 0, 1, 0),
    (3, 1.0, 2, 1.0, 40, 0.0, 0, 1, 0), (4, 1.0, 3, 1.0, 0, 0.0, 0, 1, 0),
    # menus, notices, adverts, forms, comments and footers, inside and outside the article
    (1, 1.0, 0, 0.0, 1, 1.0, 1, -1, 0), (1, 1.0, 1, 1.0, 12, 0.0, 1, -1, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, 1, -1, 0), (40, 0.0, 2, 1.0, 60, 0.0, 1, -1, 0),
    (15, 0.0, 70, 0.0, 0, 0.0, 1, -1, 0), (30, 0.0, 80, 0.0, 25, 0.0, 1, 1, 0),
    (8, 0.2, 60, 0.0, 50, 0.0, 1, 1, 0), (60, 0.1, 40, 0.0, 45, 0.0, 1, 0, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 0), (5, 0.0, 30, 0.0, 0, 0.0, 1, 0, 0),
    # text outside the marked article
    (30, 0.0, 5, 0.2, 60, 0.0, 0, -1, 0), (6, 0.0, 90, 0.0, 4, 1.0, 0, -1, 0),
    (3, 1.0, 3, 1.0, 3, 1.0, 0, -1, 0), (70, 0.1, 80, 0.0, 0, 0.0, 0, -1, 0),
    # pages that mark no article: length, links and neighbours decide
    (60, 0.0, 10, 0.0, 45, 0.0, 0, 0, 1), (35, 0.1, 50, 0.0, 3, 1.0, 0, 0, 1),
    (20, 0.0, 2, 1.0, 70, 0.0, 0, 0, 1), (8, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1),
    (5, 0.0, 40, 0.0, 50, 0.0, 0, 0, 1), (12, 0.0, 45, 0.0, 2, 1.0, 0, 0, 1),
    (40, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (18, 0.2, 30, 0.0, 25, 0.1, 0, 0, 1),
    (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (30, 0.8, 10, 0.9, 5, 1.0, 0, 0, 0), (3, 1.0, 50, 0.0, 2, 1.0, 0, 0, 0),
    (12, 0.9, 60, 0.0, 40, 0.0, 0, 0, 0), (5, 0.6, 4, 0.8, 6, 0.5, 0, 0, 0),
)


def grow(rows: tuple, least_gain: float = 1e-9):
    """A decision tree by Gini impurity: ``(feature, limit, low, high)`` or a label."""
    labels = [row[-1] for row in rows]

    def impurity(part):
        ones = sum(row[-1] for row in part)
        return ones * (len(part) - ones) / len(part) if part else 0.0

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            parts = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            gain = impurity(rows) - impurity(parts[0]) - impurity(parts[1])
            if best is None or gain > best[0] + 1e-12:
                best = gain, feature, limit, parts
    if len(set(labels)) == 1 or best is None or best[0] < least_gain:
        return int(2 * sum(labels) >= len(labels))
    _, feature, limit, (low, high) = best
    return feature, limit, grow(low, least_gain), grow(high, least_gain)


@lru_cache(maxsize=1)
def block_tree():
    return grow(LABELLED_BLOCKS)


def decide(tree, values: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if values[feature] <= limit else high
    return bool(tree)


def _surrounding(found: list[tuple], elements: list[tuple[str, tuple]]) -> set[int]:
    """Elements that look like side elements but hold the article or the whole page.

    ``found`` has each block's words, side elements and innermost article or main element;
    ``elements`` has each element's tag and the side elements from the outermost to itself.
    """
    marked = Counter()
    held = Counter()
    for words, sides, main in found:
        held.update(dict.fromkeys(sides, words))
        if main is not None:
            marked[main] += words
    if marked:
        article = max(marked, key=lambda e: (marked[e] / SIDE_ODDS ** len(elements[e][1]), -e))
        return set(elements[article][1])
    return {e for e, words in held.items() if words >= PAGE_SHARE * sum(w for w, _, _ in found)
            and (elements[e][0] == "form" or elements[e][0] not in SIDE_TAGS)}


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool, bool]]:
    """``(text, words, linked words, in side element, in main element, running text)`` of every block."""
    found, running, parts, linked = [], [], [], 0
    in_text = False
    elements: list[tuple[str, tuple]] = []  # tag, side elements from the outermost to this one
    open_tags: list[tuple[str, tuple, int | None]] = []  # tag, side elements, innermost main element
    links = 0

    def close():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            words = text.count(" ") + 1
            found.append((text, words, min(linked, words), *(open_tags[-1][1:] if open_tags else ((), None))))
            running.append(in_text and not (open_tags and open_tags[-1][0] == "li"))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        text = token[5]
        if text is not None:
            parts.append(text)
            if links:
                linked += len(text.split())
            continue
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        close()
        in_text = tag in TEXT_TAGS and not token[2]
        if open_tags and open_tags[-1][0] == "p" and (tag == "p" or not token[2]):
            open_tags.pop()  # the next block ends a paragraph, with or without its end tag
        if tag in VOID_TAGS or tag == "p":
            links = 0
            if tag in VOID_TAGS or token[2] or not _MARKS.search(token[4] or ""):
                continue
        if token[2]:
            # An end tag closes the nearest open element of its name and all inside it.
            if any(tag == name for name, _, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
            links = 0
            continue
        sides, main = open_tags[-1][1:] if open_tags else ((), None)
        marks = " ".join(m.strip("\"'") for m in _MARKS.findall(token[4] or ""))
        if main is None:
            is_side = bool(SIDE_WORDS.search(marks))
        else:
            is_side = bool(OWN_SIDE_WORDS.search(marks)) and not OWN_HEADERS.search(marks)
        is_side = is_side or tag in SIDE_TAGS
        if tag in PAGE_TAGS or tag == "header" and main is not None:
            is_side = False  # the page itself, or the article's own heading
        if is_side:
            sides = (*sides, len(elements))
        if tag in MAIN_TAGS:
            main = len(elements)
        elements.append((tag, sides))
        open_tags.append((tag, sides, main))
    close()
    around = _surrounding([block[1:2] + block[3:] for block in found], elements)
    return [(text, words, linked, not around.issuperset(sides), main is not None, in_text)
            for (text, words, linked, sides, main), in_text in zip(found, running)]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line."""
    found = text_blocks(page or "")
    has_main = any(block[4] for block in found)
    tree, kept = block_tree(), []

    def size(i: int, beside: tuple) -> tuple[int, float]:
        # A menu next to the article says nothing about the article's first and last block.
        if not 0 <= i < len(found) or beside[4] and found[i][3:5] != beside[3:5]:
            return 0, 0.0
        # Linked paragraphs of an article are no menu, however many follow each other.
        if beside[4] and beside[5] and found[i][5] and found[i] is not beside:
            return found[i][1], 0.0
        return found[i][1], found[i][2] / found[i][1]

    for i, block in enumerate(found):
        place = INSIDE if block[4] else OUTSIDE if has_main else UNMARKED
        if decide(tree, (*size(i, block), *size(i - 1, block), *size(i + 1, block), block[3], place)):
            kept.append(block[0])
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``; other columns stay."""
    own = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [n for n in batch.schema.names if n != "html"]
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.string())],
                                             names=[*names, "text"])

    return own.mapInArrow(run, own.drop("html").withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read(spark, input_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
