"""Tokenising expressions.

Tokens are cut the way the review models expect: ASCII letters are lower-cased
(every other character is left as it is), the text is split at every run of
characters outside ``[A-Za-z0-9_]`` and empty pieces are dropped.  Non-ASCII
letters therefore split words (``Kölsch`` gives ``k`` and ``lsch``) and
``isn't`` gives ``isn`` and ``t``.  Order and repeats are kept.

Stop words and lemmas are fixed reference lists.  They are held in the query plan
and looked up by hash, without a shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SPLIT_PATTERN = "[^A-Za-z0-9_]+"

def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; other characters are unchanged."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def raw_tokens(col: Column) -> Column:
    """ASCII-lower-case, split at non-word runs and drop empty pieces."""
    pieces = F.split(ascii_lower(F.coalesce(col, F.lit(""))), TOKEN_SPLIT_PATTERN, -1)
    return F.filter(pieces, lambda t: t != F.lit(""))


def clean_stop_words(stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per stop word: leading byte-order mark removed, blanks trimmed,
    lower-cased, empty lines dropped, all lists together."""
    word = F.lower(F.trim(F.regexp_replace(F.col(word_col), "^\ufeff", "")))
    return (stop_words.select(word.alias("word"))
            .filter(F.col("word") != "")
            .distinct())


def drop_stop_words(tokens: Column, stop_list: list[str]) -> Column:
    """Remove stop words from a token array, keeping order and repeats (a hash lookup per token)."""
    return F.filter(tokens, lambda t: ~t.isin(stop_list)) if stop_list else tokens


def lemmatize(tokens: Column, lemmas: dict[str, str]) -> Column:
    """Replace each token that has a lemma by it; only those are looked up in the map."""
    if not lemmas:
        return tokens
    terms = sorted(lemmas)
    lemma_of = F.map_from_arrays(F.array(*map(F.lit, terms)), F.array(*(F.lit(lemmas[t]) for t in terms)))
    return F.transform(tokens, lambda t: F.when(t.isin(terms), F.element_at(lemma_of, t)).otherwise(t))
