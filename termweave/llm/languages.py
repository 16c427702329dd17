"""Language of a text, from one filter that says in which languages each letter triple occurs.

A language keeps the triples that make up at least one in ``RARE`` of its letters' triples, so it has at most ``RARE`` of
them, however large the corpus is.  The Bloom filters of all languages lie side by side: each slot is a word whose
bits stand for languages, so the slots of a triple, joined by AND, give all its languages at once.  Ones are
counted per language over the whole text, and what the filter is expected to add by chance is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.hashing import mix
from termweave.llm.tables import read_documents, whole_text

#: A language keeps triples down to this rate (one in RARE).
RARE = 20_000
#: Slots per triple of the largest language, and slots that each triple sets.
SLOTS, HASHES = 16, 3
#: Characters looked at together.
PIECE = 1 << 20
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def triples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For pieces of the texts: each letter's text number, and the letter with both its neighbours as one number.

    Case is ignored.  A neighbour that is no letter counts as 0, the end of the word.
    """
    low = pc.utf8_lower(texts)
    ends = np.cumsum(pc.utf8_length(low).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    joined = "\n".join(["", *low.to_pylist(), ""])
    for first in range(1, len(joined) - 1, PIECE):
        code = np.frombuffer(joined[first - 1 : first + PIECE + 1].encode("utf-32-le"), dtype=np.uint32)
        code = np.where(letters()[code], code, 0).astype(np.uint64)
        at = np.flatnonzero(code[1:-1])
        found = code[at] << np.uint64(42) | code[at + 1] << np.uint64(21) | code[at + 2]
        yield np.searchsorted(ends, at + (first - 1), side="right"), found


def triple_counts(labelled: DataFrame) -> DataFrame:
    """(lang, triple, n) over all rows of (lang, text) with both."""

    def run(batches):
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            owner = names.indices.to_numpy()
            for row, found in triples(batch.column(1)):
                for code in np.unique(owner[row]):
                    values, counts = np.unique(found[owner[row] == code], return_counts=True)
                    lang = pa.array([names.dictionary[int(code)].as_py()] * len(values), pa.string())
                    yield pa.RecordBatch.from_arrays([lang, pa.array(values.view(np.int64)), pa.array(counts)], ["lang", "triple", "n"])

    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return known.mapInArrow(run, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageFilter:
    """One Bloom filter per language, bit by bit in shared slots; languages by falling size."""

    languages: list[str]
    #: slots x words of 64 languages
    slots: np.ndarray

    def places(self, found: np.ndarray) -> Iterator[np.ndarray]:
        """The slots of each triple, one array per hash."""
        spread = mix(found.copy())
        step = mix(spread.copy()) | np.uint64(1)
        for k in range(HASHES):
            yield ((spread + np.uint64(k) * step) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def has(self, masks: np.ndarray, language: int) -> np.ndarray:
        return masks[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def chances(self) -> np.ndarray:
        """Per language, how likely an unknown triple seems to belong to it."""
        return np.array([self.has(self.slots, k).mean() ** HASHES for k in range(len(self.languages))])

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Letters per text, and per text and language the triples it has of it, less those expected by chance."""
        sizes, held = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for row, found in triples(texts):
            masks = np.bitwise_and.reduce([self.slots[place] for place in self.places(found)])
            sizes += np.bincount(row, minlength=len(texts))
            for k in range(len(self.languages)):
                held[:, k] += np.bincount(row, self.has(masks, k), minlength=len(texts))
        chance = self.chances()
        return sizes, (held - sizes[:, None] * chance) / (1 - chance)


def fit_languages(labelled: DataFrame) -> LanguageFilter:
    """Learn the languages named in ``lang`` from all rows of (lang, text)."""
    counts = triple_counts(labelled)
    # one row per language and triple, at most RARE triples for each language
    totals = counts.groupBy("lang").agg(F.sum("n").alias("letters"))
    kept = counts.join(totals, "lang").where(F.col("n") * RARE >= F.col("letters")).select("lang", "letters", "triple").toPandas()
    sizes = kept.groupby("lang").agg(letters=("letters", "first"), triples=("triple", "size")).reset_index()
    sizes = sizes.sort_values(["letters", "lang"], ascending=[False, True])
    largest = int(sizes.triples.max()) if len(sizes) else 1
    slots = np.zeros((1 << (SLOTS * largest).bit_length(), -(-len(sizes) // 64)), dtype=np.uint64)
    fitted = LanguageFilter(sizes.lang.tolist(), slots)
    for k, lang in enumerate(fitted.languages):
        for place in fitted.places(kept.triple[kept.lang == lang].to_numpy().view(np.uint64)):
            slots[np.unique(place), k // 64] |= np.uint64(1 << k % 64)
    return fitted


def name_languages(docs: DataFrame, fitted: LanguageFilter) -> DataFrame:
    """Name the language of every whole text.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns one row per row: doc_id, lang_pred and score, the share of the
    text's letter triples that belong to that language.  Equal counts go to the language with more text learned.
    Texts that are null or have no letter are ``und`` with score 0, and so are all texts if no language was learned.  An empty table
    gives no rows.
    """

    def run(batches):
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if fitted.languages:
                sizes, held = fitted.count(batch.column(1))
                best = held.argmax(axis=1)
                scores = np.clip(held.max(axis=1) / np.maximum(sizes, 1), 0, 1)
                names = [fitted.languages[k] if size else UNDETERMINED for k, size in zip(best.tolist(), sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a third of them, by a checksum of the id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs = read_documents(spark, data_dir)
    fitted = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return name_languages(docs, fitted).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
