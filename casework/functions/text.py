"""Text cleaning expressions.

Spark's ``trim`` strips only the ASCII space, while form input arrives padded
with tabs, no-break and ideographic spaces or a byte-order mark, so trimming here
uses the Unicode White_Space property plus U+FEFF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) plus the byte-order mark U+FEFF.
_WS = r"[\p{IsWhite_Space}\x{FEFF}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or empty text, otherwise the text unchanged."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with empty results as NULL."""
    return blank_to_null(trim_ws(c))


def ci_ai(c: Column | str) -> Column:
    """The same text under a case- and accent-insensitive collation, for sorting and equality."""
    return F.collate(_col(c), "UNICODE_CI_AI")


def label_or_id(name: Column | str, prefix: str, key: Column | str) -> Column:
    """A display label: the name, or ``<prefix> <id>`` when the name is NULL or empty."""
    name = _col(name)
    return F.when(name.isNull() | (name == F.lit("")),
                  F.concat(F.lit(prefix + " "), _col(key).cast("string"))).otherwise(name)


# Letters that Unicode collation tells from their base letter although they decompose to it.
OWN_LETTERS = "Ййآأؤإئ"
# Marks that collation ignores: accents, points, and the dots below Indian letters.  Vowel signs are letters to it.
_MARKS = r"[\p{M}&&[\p{IsInherited}\p{IsHebrew}\p{IsArabic}\p{IsCyrillic}\x{93C}\x{9BC}\x{A3C}\x{ABC}\x{B3C}]]+"


def _fold_table() -> tuple[str, str]:
    """Accented letters of all scripts and their base letter, derived from Unicode decomposition."""
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0xFFFF)):
        if unicodedata.category(ch)[0] != "L" or ch in OWN_LETTERS:
            continue
        form = "NFKD" if unicodedata.name(ch, "").startswith("LATIN") and ch < "\u1f00" else "NFD"
        base = "".join(c for c in unicodedata.normalize(form, ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()

# Letters that Unicode collation compares as a base letter with a secondary mark although
# they have no decomposition: stroke and bar letters and dotless i, with their base letter.
STROKE_LETTERS = "łŁøØđĐħĦŧŦƀɨı"
STROKE_BASES = "lLoOdDhHtTbii"
# Ligatures and sharp s, which collation expands to two letters.
EXPANSIONS = [("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"), ("ß", "ss")]


def fold(c: Column | str) -> Column:
    """Case- and accent-folded text for matching: ``José`` and ``JOSE`` both become ``jose``."""
    out = F.translate(F.regexp_replace(_col(c), _MARKS, ""), _FOLD_SRC + STROKE_LETTERS,
                      _FOLD_DST + STROKE_BASES)
    for letter, expansion in EXPANSIONS:
        out = F.replace(out, F.lit(letter), F.lit(expansion))
    return F.lower(out)


def like_pattern(term: Column | str) -> Column:
    """A search term as a well-formed ``LIKE`` pattern (backslash escape).

    ``%`` and ``_`` stay wildcards and ``\\%``, ``\\_`` and ``\\\\`` stay escapes.  A
    backslash before any other character just keeps that character, and a final
    lone backslash stands for itself, so no term can make the pattern invalid.
    """
    t = _col(term)
    # A trailing odd backslash becomes an escaped backslash.
    t = F.regexp_replace(t, r"(?<!\\)((?:\\\\)*)\\$", r"$1\\\\\\\\")
    # Keep valid escape pairs; drop the backslash of any other pair.
    return F.regexp_replace(t, r"(\\[%_\\])|\\(.)", "$1$2")
