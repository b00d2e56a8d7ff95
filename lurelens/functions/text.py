"""Text features as native Spark expressions (no Python UDFs).

All functions take and return Columns, so Catalyst can fuse them into one
whole-stage-codegen projection and share the lower-cased text between them.
NULL text behaves like the empty string, except in ``clean_text``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurelens.functions.lexicons import lexicon

# The white space that separates words: the code points Python's
# ``str.split()`` splits on (U+0009-000D, U+001C-001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WHITE_SPACE_CHARS = ("".join(chr(c) for c in range(0x09, 0x0E)) + "".join(chr(c) for c in range(0x1C, 0x20))
                     + "\u0020\u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")
# Runs of anything else, written with the White_Space property (the same
# set plus U+001C-001F), which the regex engine tests much faster.
WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
# Characters kept by cleaning: ASCII letters and digits, space, tab, line feed,
# vertical tab, form feed and carriage return.
CLEAN_PATTERN = r"[^a-z0-9 \t\n\x0B\f\r]"
TOKEN_PATTERN = "[a-z0-9]+"
UPPERCASE_PATTERN = r"\p{IsUppercase}"

FEATURE_COLUMNS = ("text_cleaned", "urgency_score", "scarcity_score",
                   "social_proof_score", "text_length", "caps_ratio", "words_array")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Lower-case, then replace every character that is not an ASCII letter,
    digit or white space with one space.  Nothing is trimmed; NULL stays NULL."""
    return F.regexp_replace(F.lower(_col(text)), CLEAN_PATTERN, " ")


def keyword_score(text: Column | str, terms: Iterable[str]) -> Column:
    """Number of list entries found as case-insensitive substrings.

    Each entry counts at most once per text, entries listed twice count
    twice, and there are no word boundaries ('know' contains 'now').
    """
    lowered = F.lower(_text(text))
    terms = list(terms)
    if not terms:
        return F.lit(0)
    hits = [lowered.contains(term.lower()).cast("int") for term in terms]
    total = hits[0]
    for hit in hits[1:]:
        total = total + hit
    return total.cast("int")


def keyword_hits(text: Column | str, terms: Iterable[str]) -> Column:
    """The list entries (in list order, repeats kept) the text contains."""
    lowered = F.lower(_text(text))
    terms = list(terms)
    if not terms:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(lowered.contains(t.lower()), F.lit(t)) for t in terms]))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters in the raw text."""
    return F.regexp_count(_text(text), F.lit(WORD_PATTERN)).cast("int")


def caps_ratio(text: Column | str) -> Column:
    """Upper-case characters over all characters, as a 32-bit float."""
    t = _text(text)
    upper = F.regexp_count(t, F.lit(UPPERCASE_PATTERN))
    return (upper / F.greatest(F.length(t), F.lit(1))).cast("float")


def tokenize(text: Column | str) -> Column:
    """Ordered runs of a-z and 0-9 in the cleaned text, repeats kept."""
    return F.regexp_extract_all(F.lower(_text(text)), F.lit(TOKEN_PATTERN), 0)


def text_feature_columns(text: Column | str = "text",
                         lexicon_name: str = "default",
                         lexicons: Mapping[str, Iterable[str]] | None = None) -> dict[str, Column]:
    """The seven feature columns, keyed by their output names."""
    lex = dict(lexicons) if lexicons is not None else lexicon(lexicon_name)
    return {
        "text_cleaned": clean_text(text),
        "urgency_score": keyword_score(text, lex["urgency"]),
        "scarcity_score": keyword_score(text, lex["scarcity"]),
        "social_proof_score": keyword_score(text, lex["social_proof"]),
        "text_length": word_count(text),
        "caps_ratio": caps_ratio(text),
        "words_array": tokenize(text),
    }
