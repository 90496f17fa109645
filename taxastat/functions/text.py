"""Text rules: search labels, accent folding, words, delimited-file fields."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxastat.config import FLORA_GROUP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_common_name(c: Column | str) -> Column:
    """The common name up to its first comma (alternatives follow the comma)."""
    return F.substring_index(_col(c), ",", 1)


def strip_parenthetical(c: Column | str) -> Column:
    """Remove from the first '(' to the last ')', with the white space before it."""
    return F.regexp_replace(_col(c), r"(?s)\s*\(.*\)", "")


def search_label(group: Column | str, scientific: Column | str, common: Column | str) -> Column:
    """The label field users type.

    The scientific name alone for plants and ungrouped taxa; otherwise
    "<common name> (<scientific name>)", the common name cut at its first comma
    and stripped of remarks in brackets, or " -" when there is none.
    """
    g, lb, nv = _col(group), _col(scientific), _col(common)
    shown = F.when(nv.isNull(), F.lit(" -")).otherwise(strip_parenthetical(first_common_name(nv)))
    return (
        F.when(g.isNull() | (g == F.lit(FLORA_GROUP)), lb)
        .otherwise(F.concat(shown, F.lit(" ("), lb, F.lit(")")))
    )


def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """From the Unicode database: letters that fold to one other letter once marks and
    case are gone, those letters, and the letters that fold to several (ß to ss)."""
    src, dst, longer = [], [], {}
    for ch in map(chr, range(0x80, 0xD800)):
        if 0xAC00 <= ord(ch) < 0xD7A4:  # composed Hangul syllables hold no marks
            continue
        bare = "".join(d for d in unicodedata.normalize("NFD", ch) if unicodedata.category(d)[0] != "M")
        folded = unicodedata.normalize("NFD", bare.casefold())
        folded = "".join(d for d in folded if unicodedata.category(d)[0] != "M")
        if folded != ch and len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            longer[ch] = folded
    return "".join(src), "".join(dst), longer


_ACCENTED, _BASE, _LONGER = _fold_tables()


def fold_text(c: Column | str) -> Column:
    """Fold for search: decompose, drop combining marks, fold case, collapse
    white-space runs to one space and trim the ends. É matches e and ß matches ss; Œ stays œ."""
    text = _col(c)
    spelled = text
    for letter, letters in _LONGER.items():
        spelled = F.replace(spelled, F.lit(letter), F.lit(letters))
    text = F.when(text.rlike(f"[{''.join(_LONGER)}]"), spelled).otherwise(text)
    unmarked = F.regexp_replace(F.translate(text, _ACCENTED, _BASE), r"\p{M}+", "")
    spaced = F.regexp_replace(F.lower(unmarked), r"\s+", " ")
    return F.btrim(spaced, F.lit(" "))


def csv_field(c: Column | str, doubled: bool = False) -> Column:
    """A delimited-file field: the value in double quotes with inner quotes doubled (unless
    they are ``doubled`` already), or the bare letters NA for a missing value.

    It names the value once, so that Spark works out a long text and its record in one step."""
    text = _col(c).cast("string")
    quoted = F.concat(F.lit('"'), text if doubled else F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(quoted, F.lit("NA"))


def csv_number(c: Column | str) -> Column:
    """A numeric field written as plain digits, NA when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))
