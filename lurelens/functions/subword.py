"""Subword (WordPiece-style) encoding of one text, for sentiment models.

Runs inside an Arrow-batched UDF (see ``lurelens.operators.sentiment``) and
uses only the standard library, so it can be shipped to executors by value.
Encoding stops as soon as the id budget is full, so very long pages cost no
more than their first few hundred words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from functools import lru_cache

CLS, SEP, PAD, UNK = "[CLS]", "[SEP]", "[PAD]", "[UNK]"
MAX_WORD_CHARS = 100
CONTINUATION = "##"


# White space, but for the control characters that are dropped: all that ``str.isspace``
# knows except vertical tab, form feed, U+001C-001F and U+0085.
RAW_WORD = re.compile(r"(?:\S|[\x0b\x0c\x1c-\x1f\x85])+")


def normalize_word(word: str) -> str:
    """Drop U+FFFD, control, format and private-use characters, lower-case the rest and
    remove accents."""
    kept = "".join(c for c in word if c != "\ufffd" and unicodedata.category(c) not in ("Cc", "Cf", "Co"))
    return "".join(c for c in unicodedata.normalize("NFD", kept.lower()) if unicodedata.category(c) != "Mn")


@lru_cache(maxsize=10_000)
def stands_alone(char: str) -> bool:
    """Whether a character is a word of its own: punctuation, ASCII symbols and CJK
    ideographs.  Other symbols, such as the euro sign, stay inside words."""
    kind = unicodedata.category(char)[0]
    name = unicodedata.name(char, "")
    return kind == "P" or (kind == "S" and char.isascii()) or (name.startswith("CJK ") and "IDEOGRAPH" in name)


def split_words(word: str) -> list[str]:
    """Split off each character that stands alone."""
    out, start = [], 0
    for at, char in enumerate(word):
        if stands_alone(char):
            out += [word[start:at], char]
            start = at + 1
    return [w for w in (*out, word[start:]) if w]


def word_pieces(word: str, vocab: Mapping[str, int], unk_id: int,
                max_chars: int = MAX_WORD_CHARS) -> list[int]:
    """Greedy longest-match-first pieces of one word; [UNK] when any
    position matches nothing or the word is too long."""
    if len(word) > max_chars:
        return [unk_id]
    ids: list[int] = []
    start = 0
    while start < len(word):
        end = len(word)
        found = None
        while start < end:
            piece = word[start:end] if start == 0 else CONTINUATION + word[start:end]
            if piece in vocab:
                found = vocab[piece]
                break
            end -= 1
        if found is None:
            return [unk_id]
        ids.append(found)
        start = end
    return ids


def encode(text: str | None, vocab: Mapping[str, int], max_length: int = 512) -> list[int]:
    """[CLS], the piece ids, [SEP]; pieces beyond ``max_length - 2`` dropped."""
    unk_id = vocab[UNK]
    budget = max_length - 2
    ids: list[int] = []
    if text:
        for raw in RAW_WORD.finditer(text):
            for word in split_words(normalize_word(raw[0])):
                ids.extend(word_pieces(word, vocab, unk_id))
            if len(ids) >= budget:
                break
    return [vocab[CLS], *ids[:budget], vocab[SEP]]
