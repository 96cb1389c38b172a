"""Balance texts with a decimal comma to exact two-place decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sinistral.constants import MONEY

# A plain signed number: digits with an optional fraction, or a fraction
# alone, and an optional exponent.  Anything else ('n/d', 'inf', 'NaN',
# '#REF!', thousands separators) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space ignored around a balance: the ASCII characters, the no-break space and the other Unicode spaces.
BLANKS = " \t\n\x0b\f\r\x85\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# A number with more decimals than the parser keeps, some of the later ones not zero.
_LONG_FRACTION = r"^([+-]?[0-9]*\.[0-9]{16})[0-9]*[1-9][0-9]*$"

# Wide enough to hold any two-place amount and keep the digits that decide
# half-even rounding.
_PARSE_TYPE = "decimal(38,18)"


def round_money(value: Column) -> Column:
    """Half-even rounding to two places, then narrowing to the money type.

    Rounding happens before the cast because a decimal cast rounds half-up.
    """
    return F.bround(value, 2).try_cast(MONEY)


def parse_balance(text: Column | str) -> Column:
    """Decimal-comma text to ``decimal(18,2)``, null when it is not a number.

    Every ',' becomes '.', surrounding white space is ignored, and the rest
    must be a plain signed number; so '1.234,56' is null while '1.234' is 1.23.
    """
    t = F.col(text) if isinstance(text, str) else text
    # A character trim, not a regular expression: the text is cleaned twice
    # per row (test and cast) and this is the hottest expression of the jobs.
    cleaned = F.btrim(F.translate(t, ",", "."), F.lit(BLANKS))
    # A cast to the parse type rounds; one last digit stands for all that are cut off, so that it cannot make a tie.
    short = F.when(F.length(cleaned) > 17, F.regexp_replace(cleaned, _LONG_FRACTION, "$11")).otherwise(cleaned)
    number = F.when(cleaned.rlike(NUMBER_PATTERN), short.try_cast(_PARSE_TYPE))
    return round_money(number)
