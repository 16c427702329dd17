"""Column expressions: flag decoders, presence tests, text folding and search words."""

from termweave.functions.flags import FLAG_FALSE, FLAG_TRUE, flag_reading, lenient_flag, strict_flag, strict_flag_valid
from termweave.functions.text import (
    fold_accents,
    fold_space_case,
    non_empty,
    search_words,
    with_tsvector,
)

__all__ = [
    "FLAG_TRUE",
    "FLAG_FALSE",
    "flag_reading",
    "lenient_flag",
    "strict_flag",
    "strict_flag_valid",
    "fold_accents",
    "fold_space_case",
    "non_empty",
    "search_words",
    "with_tsvector",
]
