"""Keyword lists that define the three manipulative-language categories.

Order matters and repeats are deliberate: a score counts list entries, so an
entry listed twice ('trending') counts twice.  Never deduplicate these lists.
"""

from __future__ import annotations

# Urgency entries (16), in scoring order.
URGENCY = ("limited", "hurry", "soon", "now", "quick", "fast", "expire", "deadline",
           "flash", "urgent", "today", "last", "ending", "final", "exclusive", "now or never")

# Scarcity entries (14), in scoring order.
SCARCITY = ("only", "left", "few", "limited", "exclusive", "rare", "stock", "running out",
            "almost gone", "remaining", "last chance", "shortage", "sell out", "popular")

# Social-proof entries (13), in scoring order; 'trending' is listed twice.
SOCIAL_PROOF = ("popular", "best seller", "trending", "others", "customers", "reviews",
                "rating", "people", "join", "everyone", "trending", "favorite", "recommended")

# The preprocessing job's social-proof list: the same 13 entries, then 'fake'.
SOCIAL_PROOF_EXTENDED = SOCIAL_PROOF + ("fake",)

CATEGORIES = ("urgency", "scarcity", "social_proof")

LEXICONS = {
    "default": {"urgency": URGENCY, "scarcity": SCARCITY, "social_proof": SOCIAL_PROOF},
    "extended": {"urgency": URGENCY, "scarcity": SCARCITY,
                 "social_proof": SOCIAL_PROOF_EXTENDED},
}


def lexicon(name: str = "default") -> dict[str, tuple[str, ...]]:
    """The category -> entries mapping of a named lexicon preset."""
    try:
        return LEXICONS[name]
    except KeyError:
        raise ValueError(f"unknown lexicon {name!r}; choose from {sorted(LEXICONS)}") from None


def entries(name: str = "default") -> list[tuple[str, int, str]]:
    """(category, 1-based position, term) for every entry, repeats included."""
    lex = lexicon(name)
    return [(category, position, term)
            for category in CATEGORIES
            for position, term in enumerate(lex[category], start=1)]
