"""Byte-pair encoding and decoding with an existing vocabulary, fragment by fragment.

A merge only ever makes a token of the vocabulary.  So where two neighbouring bytes occur side by side in no token, no
merge can reach across them: the text may be cut there, and the fragments encode independently.  Such forced
boundaries cut rare long words into short fragments that recur all the time, and each distinct fragment is
encoded once per task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from termweave.llm.tables import read_documents, whole_text
from termweave.operators.keys import number_rows
from termweave.session import materialize

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces remembered by a task; beyond it the memory starts anew.
REMEMBERED = 300_000
#: Characters of text that are encoded together, at least one whole text.
GROUP = 1 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes whole texts with a byte-level vocabulary given as a tokenizers JSON document."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        self.to_letters = dict(enumerate(letters))
        values = {c: b for b, c in enumerate(letters)}
        self.tokens: dict[str, bytes] = {}
        #: joined[a, b]: byte b follows byte a inside some token
        self.joined = np.zeros((256, 256), dtype=bool)
        for token, number in spec["model"]["vocab"].items():
            if all(c in values for c in token):
                raw = bytes(values[c] for c in token)
                self.tokens[str(number)] = raw
                both = np.frombuffer(raw, dtype=np.uint8)
                self.joined[both[:-1], both[1:]] = True
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {str(n): s.encode() for s, n in self.special.items()}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # merges fragments only: no byte stands for white space, so fragments can be handed over separated by it
        self.merger = Tokenizer.from_str(definition)
        self.merger.pre_tokenizer = WhitespaceSplit()
        self._forget()

    def _forget(self) -> None:
        #: ids of the fragments and of the pieces met so far, in decimal, each followed by a comma
        self.fragments: dict[str, str] = {}
        self.pieces: dict[str, str] = {s: f"{n}," for s, n in self.special.items()}
        #: what the ids of each piece decode to
        self.decoded: dict[str, bytes] = {s: s.encode() for s in self.special}

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces together, each cut at its forced boundaries."""
        raw = [p.encode() for p in pieces]
        data = b"".join(raw)
        values = np.frombuffer(data, dtype=np.uint8)
        ends = np.cumsum([len(r) for r in raw])
        cut = np.append(~self.joined[values[:-1], values[1:]], True)
        cut[ends - 1] = True
        cuts = np.flatnonzero(cut) + 1
        letters = data.decode("latin-1").translate(self.to_letters)
        fragments = [letters[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
        new = [f for f in dict.fromkeys(fragments) if f not in self.fragments]
        if new:
            found = self.merger.encode(" ".join(new), add_special_tokens=False)
            bounds = np.searchsorted(np.array(found.word_ids), np.arange(len(new) + 1)).tolist()
            ids = [f"{i}," for i in found.ids]
            self.fragments.update(zip(new, ["".join(ids[a:b]) for a, b in zip(bounds, bounds[1:])]))
        encoded = [self.fragments[f] for f in fragments]
        bounds = [0, *(np.searchsorted(cuts, ends) + 1).tolist()]
        encoded = ["".join(encoded[a:b]) for a, b in zip(bounds, bounds[1:])]
        self.pieces.update(zip(pieces, encoded))
        self.decoded.update(zip(pieces, map(self.decode, encoded)))

    def decode(self, ids: str) -> bytes:
        """The bytes that decimal ids, each followed by a comma, stand for."""
        return b"".join([self.tokens[i] for i in ids.split(",")[:-1]])

    def split(self, text: str) -> list[str]:
        """The pieces that merge on their own; special tokens' strings are pieces too."""
        if not self.special or not self.specials.search(text):
            return SPLIT.findall(text)
        pieces, at = [], 0
        for special in self.specials.finditer(text):
            pieces += [*SPLIT.findall(text[at : special.start()]), special[0]]
            at = special.end()
        return pieces + SPLIT.findall(text[at:])

    def encode(self, texts: list[str]) -> list[tuple[str, bytes]]:
        """Per text: its ids in decimal, joined by commas, and the UTF-8 bytes of the text that they decode to."""
        split = [self.split(t) for t in texts]
        if len(self.pieces) > REMEMBERED:
            self._forget()
        if new := list({p for pieces in split for p in pieces}.difference(self.pieces)):
            self._learn(new)
        ids, decoded = self.pieces.__getitem__, self.decoded.__getitem__
        return [("".join(map(ids, pieces))[:-1], b"".join(map(decoded, pieces))) for pieces in split]


@lru_cache(maxsize=1)
def coder(definition: str) -> BytePairCoder:
    """The coder of this Python worker: later tasks find what earlier ones have encoded."""
    return BytePairCoder(definition)


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = False, place: str | None = None) -> DataFrame:
    """Encode and decode the whole text of every row.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns per row: doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by commas), decoded_sha256 (of the decoded text in UTF-8), if ``with_ids`` the ids, and the whole-number column ``place`` as position, if given.  Null and empty texts
    have no tokens.  Special tokens' strings in a text become those tokens, as in the tokenizers library.
    """

    def run(batches):
        for batch in batches:
            counts, ids_hash, text_hash, all_ids = [], [], [], []
            for texts in groups(batch.column(1)):
                for ids, decoded in coder(definition).encode(texts):
                    counts.append(ids.count(",") + 1 if ids else 0)
                    ids_hash.append(hashlib.sha256(ids.encode()).hexdigest())
                    text_hash.append(hashlib.sha256(decoded).hexdigest())
                    if with_ids:
                        all_ids.append(np.fromstring(ids, dtype=np.int32, sep=",") if ids else np.zeros(0, dtype=np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]
            if with_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
            if place:
                columns.append(batch.column(2))
                names.append("position")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids + ", position long" * bool(place)
    places = [F.col(place).cast("long").alias("position")] if place else []
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), *places).mapInArrow(run, schema)


def groups(column: pa.Array) -> Iterator[list[str]]:
    """The texts in groups of about ``GROUP`` characters."""
    held, size = [], 0
    for value in column:
        held.append(text := value.as_py())
        size += len(text)
        if size >= GROUP:
            yield held
            held, size = [], 0
    if held:
        yield held


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for all documents."""
    return encode_documents(read_documents(spark, data_dir), read_vocabulary())


def tokenized_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Last pipeline stage: the token ids of every document that is left, and its ``position`` in the training order, from 0.

    That order is the one in which ``docs`` was written; rows that don't come from files are written first.
    """
    placed, _ = number_rows(docs if docs.inputFiles() else materialize(docs), -1, "_place")
    return encode_documents(placed, read_vocabulary(), with_ids=True, place="_place")
