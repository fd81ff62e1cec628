"""Number parsing that never fails a job on bad text.

Spark 4 runs in ANSI mode, where ``cast`` raises on malformed input.  These
helpers use ``try_cast`` so that unreadable text becomes NULL, as the raw
files need.
"""

from pyspark.sql import Column, functions as F

# Whole decimal integer: optional sign and digits, blanks around allowed.
_WHOLE = r"^\s*[+-]?[0-9]+\s*$"
# Finite decimal number: sign, digits and an optional fraction.
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# What may stand around a number: blanks and control characters.
_AROUND = "".join(map(chr, range(1, 33)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_int(col: Column | str) -> Column:
    """Text read as a whole 32-bit integer (``0845`` is 845); else NULL.

    ``12.5``, ``---``, empty text and values out of range give NULL.
    """
    c = _col(col)
    return F.when(c.rlike(_WHOLE), F.trim(c).try_cast("int"))


def text_double(col: Column | str) -> Column:
    """Text read as a double; ``NaN`` is NaN, unreadable text NULL.

    Forms that only programming languages know (``1d``, ``0x1p3``) are unreadable.
    """
    c = _col(col)
    # The cast alone reads nearly every row; a pattern on each would cost more than the cast.
    end = F.lower(F.substring(F.rtrim(c, F.lit(_AROUND)), -2, 2))
    suffixed = (end.endswith("d") | end.endswith("f")) & (end != "nf")
    return F.when(~(suffixed | c.contains("x") | c.contains("X")), c.try_cast("double"))


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a finite decimal number (NULL for NULL text)."""
    return _col(col).rlike(_DECIMAL)


def decimal_text_value(col: Column | str) -> Column:
    """Value of finite decimal text as a double, else NULL."""
    c = _col(col)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def currency_int(col: Column | str) -> Column:
    """Currency text such as ``$52,806`` or ``$52,806.75`` to whole dollars.

    Every ``$`` and ``,`` is removed and the part before a decimal point is
    read as an int; NULL, empty text, ``---`` and values beyond 32 bits give
    NULL.
    """
    digits = F.regexp_replace(_col(col), r"[$,]", "")
    whole = F.regexp_extract(digits, r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$", 1)
    return F.when(whole != "", whole.try_cast("int"))
