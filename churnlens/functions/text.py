"""Text normalisation of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Known spellings of the categorical levels of the source system.
REGION_LEVELS = ("Norte", "Centro", "Sur")
CANAL_LEVELS = ("Tienda", "Web", "WhatsApp")
CATEGORY_LEVELS = ("Vino", "Cerveza", "Destilado", "Accesorio")

# Blank, tab, line ends, no-break space.
WHITE_SPACE = " \t\n\x0b\f\r\xa0"


def trimmed_text(col: Column | str) -> Column:
    """A value without white space around it."""
    return F.trim(col, F.lit(WHITE_SPACE))


def level_form(col: Column | str, known: Sequence[str] = ()) -> Column:
    """Canonical spelling of a categorical value.

    Surrounding white space is trimmed; a value equal, ignoring case, to a known
    level takes that level's spelling; any other value gets each word's first
    letter upper-case and the rest lower-case; empty or null becomes null.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = trimmed_text(c)
    lowered = F.lower(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("string"))
    for level in known:
        out = out.when(lowered == F.lit(level.lower()), F.lit(level))
    return out.otherwise(F.initcap(trimmed))


def matches_level(col: Column | str, level: str, trim: bool = True) -> Column:
    """True when a raw value names ``level``, ignoring case (and white space when ``trim``)."""
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = trimmed_text(c)
    return F.coalesce(F.lower(c) == F.lit(level.lower()), F.lit(False))
