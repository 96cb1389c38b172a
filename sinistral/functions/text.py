"""Text keys used to compare identifiers and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def registration_key(reg: Column | str) -> Column:
    """Registration number with leading zeros removed, so '000701' and '701' meet."""
    r = F.col(reg) if isinstance(reg, str) else reg
    return F.ltrim(r, F.lit("0"))


def loose_description(text: Column | str) -> Column:
    """Description without any white space (no-break space included), lower-cased."""
    t = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(t, r"(?U)[\s\u00A0]+", ""))
