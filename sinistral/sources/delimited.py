"""Column expressions that read ';'-separated text with double-quoted fields.

A quoted field may hold ';', line breaks and doubled quotes.  A quote that does
not open a field, or opens one that is never properly closed, is plain text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field up to its closing quote.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A field after its separator.
_FIELD = rf";({_QUOTED}(?=;|\z)|[^;]*+)"
# A record with its fields, up to the line break or the end of the text.
_ANY_FIELD = rf"(?:{_QUOTED}(?=;|\r?\n|\z)|[^;\n]*+)"
_RECORD = rf"({_ANY_FIELD}(?:;{_ANY_FIELD})*+)(?:\r?\n|\z)"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often ``use`` refers to it.

    The optimizer copies a column's expression to where the column is used, even into a
    function that runs for every element of an array.  A lambda's argument is never copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _unquoted(field: Column) -> Column:
    quoted = (F.length(field) > 1) & F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"'))
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def record_fields(record: Column) -> Column:
    """The fields of one record, quotes removed.

    Only a record with a double quote is matched field by field; any other is
    exactly its ';'-split, which is far cheaper.
    """
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(_FIELD), 1), _unquoted)
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ";"))


def text_records(text: Column) -> Column:
    """The records of a text in order, without blank lines; line breaks inside quoted fields stay."""
    ended = F.transform(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda record: F.regexp_replace(record, r"\r\z", ""))
    return F.filter(ended, lambda record: F.btrim(record) != "")
