"""Encoding texts to SentencePiece ids and back, one distinct word at a time.

When no piece of a model holds a white-space marker after another character, a piece cannot
cross from one marked word into the next.  Each distinct marked word is then segmented once
per table, and the ids are joined back by position.  A model that breaks the rule is refused.
Null text counts as empty.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, types as T

from pricestar.llm.tables import read

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Bytes of words and ids that a task keeps; a full table starts again, which costs time only.
TABLE_BYTES = 96 << 20
#: What an entry takes besides its word and ids.
ENTRY_BYTES = 160
#: Longer words are not kept; a text without spaces is one word.
LONG_WORD = 64
#: Texts whose words are looked up together.
ROWS_AT_ONCE = 200

_MARKED = re.compile(r"(?: |^)( *[^ ]+|(?<= ) *$)")


class WordTable:
    """Ids of each distinct marked word, as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes, max_bytes: int = TABLE_BYTES):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin = np.array([self.model.bos_id()], "<u4").tobytes()
        self.end = np.array([self.model.eos_id()], "<u4").tobytes()
        self.max_bytes, self.held = max_bytes, 0
        self.words: dict[str, bytes] = {}

    def _marked_words(self, text: str) -> list[str]:
        """What follows each word's first marker; further spaces stay in front of the word."""
        if not text:
            return []
        if MARK in text:  # a literal marker could join two words: segment the text whole
            return [text]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return _MARKED.findall(" " + text)
        return text.split(" ")

    def _learn(self, words: list[str]) -> None:
        ids = self.model.encode(words, num_threads=1)
        ends = [0, *accumulate(map(len, ids))]
        packed = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1]).tobytes()
        for word, a, b in zip(words, ends, ends[1:]):
            self.words[word] = packed[4 * a:4 * b]
            self.held += len(word) + 4 * (b - a) + ENTRY_BYTES
        if "" in self.words:  # a lone marker; the library drops it from an empty text
            self.words[""] = np.array([self.model.piece_to_id(MARK)], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts, with the begin and end ids."""
        split = [self._marked_words(text) for text in texts]
        found = set(chain.from_iterable(split))
        if self.held > self.max_bytes:
            self.words, self.held = {}, 0
        if new := [word for word in found if word not in self.words]:
            self._learn(new)
        word_ids = self.words.__getitem__
        packed = [b"".join([self.begin, *map(word_ids, words), self.end]) for words in split]
        for word in new:
            if len(word) > LONG_WORD:
                self.held -= len(word) + len(self.words.pop(word)) + ENTRY_BYTES
        return packed

    def decode(self, packed: bytes) -> str:
        return self.model.decode(np.frombuffer(packed, "<u4").tolist())


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` defaults to the known file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
        raise ValueError("the model has pieces that cross from one word into the next")
    return model


def _transform(documents: DataFrame, model: bytes, made: list[T.StructField], make) -> DataFrame:
    """``documents`` with the columns ``made``; ``make(table, rows)`` returns them as arrays."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [field.name for field in made]
    own = documents.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*rows.columns, *make(table, rows)],
                                                 names=[*rows.schema.names, *names])

    return own.mapInArrow(run, T.StructType([*own.schema.fields, *made]))


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with ``token_ids``: packed little-endian unsigned 32-bit ids."""
    def make(table, rows):
        texts = [text or "" for text in rows["text"].to_pylist()]
        return [pa.array(table.encode(texts), pa.binary())]

    return _transform(documents, model, [T.StructField("token_ids", T.BinaryType())], make)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded_text`` made from ``token_ids``; null ids give null."""
    def make(table, rows):
        ids = rows["token_ids"].to_pylist()
        return [pa.array([None if x is None else table.decode(x) for x in ids], pa.string())]

    return _transform(encoded, model, [T.StructField("decoded_text", T.StringType())], make)


def round_trip(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with ``token_ids`` and the ``decoded_text`` made from them, in one pass."""
    def make(table, rows):
        packed = table.encode([text or "" for text in rows["text"].to_pylist()])
        return [pa.array(packed, pa.binary()), pa.array(map(table.decode, packed), pa.string())]

    return _transform(documents, model, [T.StructField("token_ids", T.BinaryType()),
                                         T.StructField("decoded_text", T.StringType())], make)


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    def make(table, rows):
        packed = table.encode([text or "" for text in rows["text"].to_pylist()])
        return [pa.array([len(x) // 4 for x in packed], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in packed]),
                pa.array([hashlib.sha256(table.decode(x).encode()).hexdigest() for x in packed])]

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    documents = read(spark, input_dir, "documents").select("doc_id", "text")
    return _transform(documents, read_model(), fields, make).drop("text")
