"""Text normalisation used when grouping dirty categorical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that ignores letter case and accents but not white space
# (Unicode root collation at primary strength).
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def normalised_label(col: Column | str) -> Column:
    """Trim surrounding white space (any Unicode space) and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def collation_key(col: Column | str, collation: str = CASE_ACCENT_INSENSITIVE) -> Column:
    """The value under a collation, so that equal-under-collation values group together."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, collation)


def case_folded(col: Column | str) -> Column:
    """The text under full Unicode case folding: ``Straße`` equals ``STRASSE``, ``Zoë`` is not ``Zoe``.

    Lower, upper and lower case in turn fold every letter but the dotless i,
    which upper case would merge with i, so it is set aside as a private
    character meanwhile.  That step between them also keeps the optimiser from
    dropping all but the last change of case.
    """
    c = F.col(col) if isinstance(col, str) else col
    upper = F.upper(F.translate(F.lower(c), "\u0131", "\ue000"))
    return F.lower(F.translate(upper, "\ue000", "\u0131"))
