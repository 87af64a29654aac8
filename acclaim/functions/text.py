"""Treebank-style tokenisation that splits off punctuation and clitics but keeps hyphenated and alphanumeric words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
)

# Characters that always form a separate token.
PUNCTUATION = r""";@#$%&?!*()\[\]{}<>"`«»“”‘’„"""
# Suffixes are split from the end of a word in this order: full stop, short clitic, long clitic.
SHORT_CLITICS = "'s|'m|'d|'"
LONG_CLITICS = "'ll|'re|'ve|n't"

_SEPARATOR_PATTERN = rf"--|\.{{2,}}|[,:](?![0-9])|[{PUNCTUATION}]"
_SUFFIX_PATTERN = (
    rf"(?U)(?=['n.])(?<=\S)({LONG_CLITICS})?({SHORT_CLITICS})?((?<!\.)\.)?(?!\S)"
)

# Most words start right after the previous match and end in a space, so try those cheap alternatives first.
_WORD_START = rf"\G|(?=\p{{L}})(?:(?<![^ \s,:{PUNCTUATION}])|(?<=\.\.))"
_TOKEN_END = rf"\.\.|\.?(?:\z|[\s{PUNCTUATION}]|[,:](?![0-9]))"
_WORD_END = rf" |[.,!] |(?=(?:{LONG_CLITICS})?(?:{SHORT_CLITICS})?(?:{_TOKEN_END}))"
_WORD_PATTERN = rf"(?U)(?:{_WORD_START})(\p{{L}}+)(?:{_WORD_END})"


def _lower_or_empty(text: Column | str) -> Column:
    return lower(coalesce(text, lit("")))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase word and punctuation tokens, in order. Null input gives an empty array."""
    padded = regexp_replace(_lower_or_empty(text), _SEPARATOR_PATTERN, " $0 ")
    return regexp_extract_all(
        regexp_replace(padded, _SUFFIX_PATTERN, " $1 $2 $3"), lit(r"(?U)\S+"), 0
    )


def letter_words(text: Column | str) -> Column:
    """Extract the alphabetic subset of `tokens` in a single regex pass over the text."""
    return regexp_extract_all(
        replace(_lower_or_empty(text), lit("--"), lit(" ")), lit(_WORD_PATTERN), 1
    )
