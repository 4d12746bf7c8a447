"""Keyword sets that mark investment-like movements by their description.

A word matches as a substring of the lower-cased description; accents are
not folded and a NULL description matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of each keyword set, as substrings of the lower-cased description.
KEYWORD_SETS: dict[str, tuple[str, ...]] = {
    "K1": ("inversion", "reten", "rescate", "plazo", "fondo", "renta"),
    "K2": ("let", "inversion"),
    "K3": ("let", "inversion", "cambios"),
    "K4": ("inversion", "letra", "fondo", "plazo", "renta", "rescate", "vto", "vencimiento"),
    "K5": ("inversion", "letra", "fondo", "plazo"),
    "K6": ("inversion", "reten", "rescate", "plazo", "fondo"),
}

# Extra rules: K2 also takes descriptions starting with this exact text
# (case-sensitive); K6 also takes 'vto' followed anywhere later by 'letra'.
K2_PREFIX = "DEB. VARIOS"
K6_PATTERN = "%vto%letra%"

# What each set is used for.
KEYWORD_SET_PURPOSE = {
    "K1": "investment or withholding descriptions",
    "K2": "term-cycle debits",
    "K3": "term-cycle credits",
    "K4": "description profile",
    "K5": "open-cycle debits",
    "K6": "monthly investment activity",
}


def matches(set_name: str, description: Column | str = "description") -> Column:
    """Boolean Column: the description belongs to keyword set ``set_name``."""
    d = F.col(description) if isinstance(description, str) else description
    low = F.lower(d)
    cond = F.lit(False)
    for word in KEYWORD_SETS[set_name]:
        cond = cond | low.contains(word)
    if set_name == "K2":
        cond = cond | d.startswith(K2_PREFIX)
    if set_name == "K6":
        cond = cond | low.like(K6_PATTERN)
    return F.coalesce(cond, F.lit(False))
