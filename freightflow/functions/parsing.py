"""Parsing of the raw export text into typed values.

Waybill measures arrive as free text.  Two rules turn them into numbers:

* rule W (wagons): after surrounding white space, an optional sign, digits
  and optionally a '.' with more digits; the value is the signed integer
  part when it fits a 32-bit integer.  '3.7' is 3, '-3.7' is -3, '3.' is 3;
  '.5', '1e2' and '99999999999' are not wagon counts.
* rule D (tons, revenue): after surrounding white space, a decimal number
  with optional sign, fraction and exponent, read as a double.  '.5', '1e2'
  and '2.1880E+02' are valid; '12,480.00', 'N/A' and '三' are not.

Anything else becomes NULL, and NULL stays NULL.  Both rules are plain
regular expressions plus ``try_cast`` so they stay inside generated code.
Patterns end in ``\\z`` (the very end of the text) rather than ``$``, which
would also match before a final line terminator such as U+0085.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule W: signed integer part, optional fraction.  Group 1 is the integer part.
WAGONS_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*\z"
# Rule D: decimal number with optional exponent.  Group 1 is the number.
DECIMAL_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*\z"
# Text that is missing in all but name: empty or only white space.
BLANK_PATTERN = r"^\s*\z"

# Working-day layouts found in the exports: YYYY-MM-DD, YYYYMMDD, YYYY/M/D.
DASHED_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})\z"
SLASHED_DATE = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wagons(c: Column | str) -> Column:
    """Rule W: the wagon count of a text, or NULL.

    One regular-expression pass: a text that does not match extracts as the
    empty string, which ``try_cast`` turns into NULL like any other
    unparsable value (and like an integer part too large for 32 bits).
    """
    return F.regexp_extract(_col(c), WAGONS_PATTERN, 1).try_cast("int")


def parse_decimal(c: Column | str) -> Column:
    """Rule D: the double value of a text, or NULL (one regular-expression pass)."""
    return F.regexp_extract(_col(c), DECIMAL_PATTERN, 1).try_cast("double")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space (NULL for NULL)."""
    return _col(c).rlike(BLANK_PATTERN)


def parse_work_day(c: Column | str) -> Column:
    """The working day of a text in one of the three export layouts, or NULL.

    Month and day may come with or without a leading zero in the dashed and
    slashed layouts; impossible dates such as 2016-02-30 are NULL.
    """
    c = _col(c)

    def as_date(pattern: str) -> Column:
        ymd = F.concat_ws(
            "-",
            F.regexp_extract(c, pattern, 1),
            F.regexp_extract(c, pattern, 2),
            F.regexp_extract(c, pattern, 3),
        )
        return F.when(c.rlike(pattern), F.try_to_date(ymd, "yyyy-M-d"))

    return F.coalesce(as_date(DASHED_DATE), as_date(COMPACT_DATE), as_date(SLASHED_DATE))
