"""Number reading rules for raw text cells.

Every rule accepts only finite decimal or scientific notation: optional sign,
digits with an optional decimal point (or a point then digits), and an optional
exponent.  Spark's string-to-double cast on its own would also accept ``1d``,
``0x1p3``, ``NaN`` and ``Infinity``, and NaN would then pass ``> 0`` tests, so the
text is checked with a pattern before the cast and the result must be finite.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import EDGE_SPACE, strip_space

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: The text between white space, if it has no characters but those of numbers.
_NUMBER_TEXT = rf"^{EDGE_SPACE}*+([0-9.eE+-]++){EDGE_SPACE}*+$"


def _read(c: Column | str, fits: Callable[[Column], Column]) -> Column:
    """The text as a double if that ``fits``, else null.

    Text made only of digits, ``.``, ``e``, ``E``, ``+`` and ``-`` that the
    double cast accepts is exactly ``NUMBER_PATTERN`` (the cast's other forms need
    letters: ``NaN``, ``Infinity``, hexadecimal, or a ``d``/``f`` suffix).

    The input stands in the expression once.  Spark copies expressions into the filters that it
    pushes down, and there a text referenced nine times is also looked up and trimmed nine times a row.
    """
    value = F.regexp_extract(_col(c), _NUMBER_TEXT, 1).try_cast("double")
    return F.try_element_at(F.filter(F.array(value), fits), F.lit(1))


def read_number(c: Column | str) -> Column:
    """Trimmed text read as a finite double, else null."""
    return _read(c, lambda v: F.abs(v) <= _MAX_DOUBLE)


def read_whole_number(c: Column | str) -> Column:
    """Trimmed text read as a finite number with no fractional part, as an int.

    ``1999`` and ``1999.0`` both give 1999; ``1999.5``, junk and values outside
    the int range give null.
    """
    return _read(c, lambda v: (F.abs(v) <= _MAX_DOUBLE) & (v == F.rint(v))).try_cast("int")


def clean_colon_value(c: Column | str) -> Column:
    """Read the quality-of-life index cell, which may be written ``': 84.47'``.

    When the trimmed text holds a colon, every colon is removed, the text trimmed,
    every single quote removed and the text trimmed again; without a colon nothing
    is removed, so ``'130.00'`` stays unreadable.  Null or unreadable gives 0.
    """
    return F.coalesce(read_number(colon_candidate(c)), F.lit(0.0))


def colon_candidate(c: Column | str) -> Column:
    """The text the colon rule tries to read: trimmed, and when it holds a colon,
    with colons and then single quotes removed (trimming after each step)."""
    text = strip_space(_col(c))
    unquoted = strip_space(F.translate(strip_space(F.translate(text, ":", "")), "'", ""))
    return F.when(text.contains(":"), unquoted).otherwise(text)


def comma_candidate(c: Column | str) -> Column:
    """The text the comma rule tries to read: every comma removed."""
    return F.translate(_col(c), ",", "")


def clean_number(c: Column | str) -> Column:
    """Read an index cell after removing thousands commas; unreadable gives 0.

    Colons and quotes are not removed, so ``'130.00'`` gives 0 here too.
    """
    return F.coalesce(read_number(comma_candidate(c)), F.lit(0.0))


def stored_decimal(c: Column | str, scale: int = 2) -> Column:
    """A double rounded half-up to ``scale`` places, as an exact decimal.

    This is the value a ``DECIMAL(p, scale)`` warehouse column holds.  Sums and
    means over it are then exact; the result is cast back to double only at the
    end of a report.
    """
    return F.round(_col(c), scale).try_cast(f"decimal(32,{scale})")
