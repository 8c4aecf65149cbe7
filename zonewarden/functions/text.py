"""Text cleaning expressions shared by every reader.

Exported sheets arrive untrimmed, with tabs, and with the literal text ``nan``
where a spreadsheet cell was empty.  These helpers turn such cells into clean
values or NULL using only built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing whitespace, including tabs and newlines.  Spark's
# ``trim`` removes spaces only.
_EDGE_WS = r"^\s+|\s+$"
# Any run of characters other than ASCII letters and digits.
_NON_ALNUM_RUN = r"[^A-Za-z0-9]+"


def strip_ws(c: Column) -> Column:
    """Remove surrounding whitespace of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def clean_cell(c: Column) -> Column:
    """Trim a cell; empty text and the spreadsheet marker ``nan`` become NULL."""
    t = strip_ws(c)
    return F.when((t == "") | (t == "nan"), F.lit(None).cast("string")).otherwise(t)


def underscore_runs(c: Column) -> Column:
    """Replace each run of non-alphanumeric ASCII characters by one ``_``."""
    return F.regexp_replace(c, _NON_ALNUM_RUN, "_")


def clean_service(c: Column) -> Column:
    """Canonical service name: trimmed, punctuation runs turned into ``_``."""
    return underscore_runs(clean_cell(c))


def clean_protocol(c: Column) -> Column:
    """Canonical protocol text.

    Upper-cased, punctuation runs become ``_``; a protocol that then starts with
    TCP or UDP keeps only its first token, so ``TCP/UDP`` and ``tcp-udp`` both
    give ``TCP``.  Anything else is kept for a later acceptance check.
    """
    t = underscore_runs(F.upper(clean_cell(c)))
    return F.when(
        t.startswith("TCP") | t.startswith("UDP"), F.substring_index(t, "_", 1)
    ).otherwise(t)


def is_wild(c: Column) -> Column:
    """True when a cell is the wildcard ``any`` in any case (after trimming)."""
    return F.lower(strip_ws(c)) == "any"


def csv_join(c: Column, sep: str = ",") -> Column:
    """Join an array column into one text cell; NULL stays NULL."""
    return F.array_join(c, sep)
