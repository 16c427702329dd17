"""Text expressions: presence tests, case/space folding, accent folding and search words.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Type of a search vector: (lexeme, 1-based positions) per distinct word.
TSVECTOR_TYPE = ArrayType(
    StructType([StructField("lexeme", StringType()), StructField("positions", ArrayType(IntegerType()))])
)

# Lower-case letters that canonical decomposition leaves whole but the search folding still rewrites.
SPECIAL_FOLDS = {"ß": "ss", "æ": "ae", "ø": "o", "œ": "oe", "đ": "d", "ł": "l", "þ": "th", "ð": "d"}

# Hangul syllables run through all combinations of a leading consonant, a vowel and an optional final consonant.
HANGUL_SYLLABLES = "[\uac00-\ud7a3]"
LEADS = "".join(map(chr, range(0x1100, 0x1113)))
VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
FINALS = "".join(map(chr, range(0x11A8, 0x11C3)))


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Pairs (source characters, base characters) for ``translate``, over all of Unicode.

    A character's base is its canonical decomposition without marks.  Apart from Hangul syllables, which are left out here, it is
    never more than one character.
    """
    folds = {ch: to for ch, to in SPECIAL_FOLDS.items() if len(to) == 1}
    for code in range(sys.maxunicode + 1):
        whole = unicodedata.normalize("NFD", chr(code))
        if whole != chr(code):
            base = [x for x in whole if not unicodedata.category(x).startswith("M")]
            if len(base) == 1:
                folds[chr(code)] = base[0]
    return "".join(folds), "".join(folds.values())


def non_empty(c: Column) -> Column:
    """Not null and at least one character long; blanks count as present."""
    return c.isNotNull() & (F.length(c) > 0)


def fold_space_case(c: Column) -> Column:
    """Collapse white space to single blanks, trim, lower-case; accents are kept."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def split_syllables(c: Column) -> Column:
    """Hangul syllables as the letters they are made of; other texts pass unchanged."""

    def letters(ch: Column) -> Column:
        place = F.ascii(ch) - 0xAC00
        final = F.when(place % 28 > 0, F.substring(F.lit(FINALS), place % 28, F.lit(1))).otherwise("")
        lead = F.substring(F.lit(LEADS), F.floor(place / 588).cast("int") + 1, F.lit(1))
        vowel = F.substring(F.lit(VOWELS), F.floor(place % 588 / 28).cast("int") + 1, F.lit(1))
        return F.when(ch.rlike(HANGUL_SYLLABLES), F.concat(lead, vowel, final)).otherwise(ch)

    return F.when(c.rlike(HANGUL_SYLLABLES), F.array_join(F.transform(F.split(c, ""), letters), "")).otherwise(c)


def fold_accents(c: Column) -> Column:
    """Lower-case letters without diacritics: canonical decomposition less its marks, with ß, æ, ø ... written out.

    Texts that differ in case, in accents or in being composed or decomposed give the same result.
    """
    # lower-case first: the capital of a special letter then needs no rule of its own
    out = F.regexp_replace(split_syllables(F.lower(c)), r"\p{M}+", "")
    out = F.translate(out, *_accent_map())
    for ch, rep in SPECIAL_FOLDS.items():
        if len(rep) > 1:
            out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def search_words(c: Column) -> Column:
    """Words of a text in order: accent-folded, lower-cased runs of letters and digits.

    A null text has no words.
    """
    folded = fold_accents(F.coalesce(c, F.lit("")))
    return F.regexp_extract_all(folded, F.lit(r"[\p{L}\p{N}]+"), 0)


def with_tsvector(df: DataFrame, source: Column, name: str = "tsv_content") -> DataFrame:
    """Add column ``name``, the search vector of ``source``: each distinct word once with its positions.

    Lexemes are sorted by code point and positions (1-based) ascend.  This matches a ``simple``
    text-search configuration: no stemming and no stop words.  The (word, position) pairs are
    sorted once and each lexeme's positions are the run of pairs starting where the word changes.

    The sorted pairs, the sorted words and the run starts are staged as their own columns: a
    higher-order function re-evaluates any expression it references inside its lambda for every
    element, so referencing the arrays by column keeps long texts at O(n log n) instead of
    recomputing the word split per element.
    """
    pairs, words, starts = "_tsv_pairs", "_tsv_words", "_tsv_starts"
    staged = df.withColumn(
        pairs,
        F.sort_array(
            F.transform(search_words(source), lambda w, i: F.struct(w.alias("w"), (i + 1).cast("int").alias("p")))
        ),
    )
    staged = staged.withColumn(words, F.transform(F.col(pairs), lambda x: x["w"]))
    n = F.size(F.col(words))
    staged = staged.withColumn(
        starts,
        F.when(
            n > 0,
            F.filter(
                F.sequence(F.lit(0), n - 1),
                lambda i: (i == 0) | (F.get(F.col(words), i) != F.get(F.col(words), i - 1)),
            ),
        ).otherwise(F.array().cast("array<int>")),
    )
    runs = F.transform(
        F.col(starts),
        lambda s, k: F.struct(
            F.get(F.col(words), s).alias("lexeme"),
            F.transform(
                F.slice(F.col(pairs), s + 1, F.coalesce(F.get(F.col(starts), k + 1), n) - s),
                lambda x: x["p"],
            ).alias("positions"),
        ),
    ).cast(TSVECTOR_TYPE)
    return staged.withColumn(name, runs).drop(pairs, words, starts)
