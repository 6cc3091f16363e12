"""Text rules for raw cells and country names.

All functions take and return ``Column`` objects, so they compile into the JVM plan
and never run Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at either end of a name: regex white space, every Unicode
# separator (spaces, line and paragraph separators, no-break spaces), the
# information separators U+001C..U+001F and NEXT LINE U+0085.  Spark's own
# ``trim`` removes only the ASCII space, which would leave tabs and U+00A0 behind.
EDGE_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
#: The same characters one by one.
EDGE_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Cells that the quality-of-life CSV reader treats as missing values.  A cell is
# missing only when it equals one of these exactly (case and spaces count).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    One trim that references its input once, so rules that nest it (the cleaners
    strip, edit and strip again) stay small expressions.  It looks at the ends of a
    text only, where a pattern would be tried at every character.
    """
    return F.btrim(_col(c), F.lit(EDGE_CHARACTERS))


def normalize_key(c: Column | str) -> Column:
    """Strip and lower-case a name with full Unicode rules, keeping accents.

    This is the lookup key of the alias table; alias resolution itself is a join
    (see ``strata.operators.conform.resolve_aliases``).
    """
    return F.lower(strip_space(c))


def missing_to_null(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null a cell that equals one of the missing-value tokens exactly."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter of every run of letters and lower-case the rest.

    The name is split into maximal runs of Unicode letters and runs of non-letters,
    so a capital follows every non-letter: ``cote d'ivoire`` gives ``Cote D'Ivoire``
    and ``guinea-bissau`` gives ``Guinea-Bissau``.  Spark's ``initcap`` capitalises
    only after spaces and would give ``Cote D'ivoire``.  A letter whose capital form
    is several letters keeps one capital: an initial ``ß`` gives ``Ss``.  One whose capital form needs a
    combining mark stays as it is, since the mark would end the run of letters.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), 0)

    def capital(first: Column) -> Column:
        upper = F.upper(first)
        return F.when(upper.rlike(r"\p{M}"), first).otherwise(
            F.concat(F.substring(upper, 1, 1), F.lower(F.substring(upper, 2, 8)))
        )

    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(capital(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")
