"""Raw ledger files delivered inside quarterly archives.

An archive member row is ``(archive, member, landed_at, content)``.  Members
ending exactly ``.csv`` (';'-separated) or ``.txt`` (tab-separated) are
decoded entirely inside the JVM: the Latin-1 bytes are decoded, split into
lines and each line split into its fields.  Workbook
members (``.xlsx``) go through :mod:`sinistral.sources.xlsx` in
``mapInPandas``.  Both paths produce the same shape, one row per data line
with the member's header, and share one header binder, so column order and
alias drift are resolved per file, never by position across files.

Every member is decoded by one task as a whole (a member holds at most a few
tens of thousands of lines), so a member that fails contributes no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sinistral.constants import (
    ACCOUNT_CODE_COLUMN,
    CLAIMS_ACCOUNT,
    CLOSING_COLUMN,
    DATE_COLUMN,
    DESCRIPTION_COLUMN,
    OPENING_COLUMN,
    REGISTRATION_ALIASES,
)
from sinistral.session import fits_broadcast
from sinistral.sources import xlsx as _xlsx
from sinistral.sources.delimited import record_fields
from sinistral.sources.xlsx import SHEET_SCHEMA, XLSX_ROWS_SCHEMA, sheet_rows, xlsx_rows

# The workbook reader depends only on the standard library and pandas; ship it
# to the Python workers by value so they need no copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_xlsx)
except (ImportError, AttributeError, ValueError):
    pass

FORMATS = ("csv", "txt", "xlsx")

# A UTF-8 byte-order mark as it reads after Latin-1 decoding.
_BOM_AS_LATIN1 = "^\u00ef\u00bb\u00bf"

LINE_COLUMNS = [
    "archive",
    "member",
    "landed_at",
    "line_no",
    "data",
    "reg_ans",
    "cd_conta",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
]


def member_format(member: Column | str) -> Column:
    """'csv', 'txt' or 'xlsx' from the exact (case-sensitive) suffix, else null."""
    m = F.col(member) if isinstance(member, str) else member
    return (
        F.when(m.endswith(".csv"), F.lit("csv"))
        .when(m.endswith(".txt"), F.lit("txt"))
        .when(m.endswith(".xlsx"), F.lit("xlsx"))
    )


def latest_deliveries(members: DataFrame) -> DataFrame:
    """Only the greatest ``landed_at`` of each (archive, member), the version later jobs read.

    The aggregate keeps only small key columns on its shuffle, and the
    members are filtered against it map-side (a broadcast semi-join behind a
    size check), so file bytes never cross the network here. Copies of one
    delivery (equal archive, member and landed_at) are identical files;
    their lines are collapsed where lines are de-duplicated, which is far
    cheaper than comparing whole files.
    """
    latest = members.groupBy("archive", "member").agg(F.max("landed_at").alias("landed_at"))
    side = F.broadcast(latest) if fits_broadcast(latest) else latest
    return members.join(side, ["archive", "member", "landed_at"], "left_semi")


def _strip_quotes(name: Column) -> Column:
    return F.regexp_replace(name, r'^"(.*)"$', "$1")


def _delimited_lines(members: DataFrame, fmt: str) -> DataFrame:
    """Members of one delimited format with ``lines`` (non-empty text lines, BOM removed)."""
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), _BOM_AS_LATIN1, "")
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: line != "")
    first = _parse_line(fmt)(F.col("lines")[0])
    header = F.when(F.size("lines") > 0, first if fmt == "csv" else F.transform(first, _strip_quotes))
    return (
        members.filter(member_format("member") == fmt)
        .select("archive", "member", "landed_at", lines.alias("lines"))
        .select("archive", "member", "landed_at", "lines", header.alias("header"))
        .withColumn("positions", header_positions(F.col("header")))
    )


def _parse_line(fmt: str) -> Callable[[Column], Column]:
    """Per-line parser to an array of any number of fields: quotes only matter in ``.csv``."""
    return record_fields if fmt == "csv" else lambda line: F.split(line, "\t")


def _delimited_rows(members: DataFrame, fmt: str) -> tuple[DataFrame, DataFrame]:
    """Heads and data rows of one delimited format.

    Each line is parsed exactly once, inside the generator input: parsing in
    a projection after the explode would let the optimizer inline the parser
    into every field lookup and into pushed-down filters, parsing each line
    many times over.
    """
    with_lines = _delimited_lines(members, fmt)
    parse = _parse_line(fmt)
    description_at = F.col("positions")["descricao"]
    # Claims lines counted per member in one pass over its lines, without exploding them.
    claims = F.filter("lines", lambda line, i: (i >= 1) & (F.try_element_at(parse(line), description_at) == CLAIMS_ACCOUNT))
    heads = with_lines.select(
        "archive",
        "member",
        "landed_at",
        F.lit(fmt).alias("format"),
        "header",
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("long").alias("n_lines"),
        F.when(_readable(F.col("header")), F.size(claims)).otherwise(F.lit(0)).cast("long").alias("n_claims"),
    )
    # Unreadable members are dropped inside the generator (exploding null gives
    # no rows): as a filter, the optimizer would push the header test below
    # the generator and decode every file once per header check.
    parsed = F.when(_readable(F.col("header")), F.transform("lines", parse))
    exploded = with_lines.select(
        "archive",
        "member",
        "landed_at",
        "header",
        "positions",
        F.posexplode(parsed).alias("line_no", "fields"),
    ).filter(F.col("line_no") >= 1)
    rows = exploded.select(
        "archive",
        "member",
        "landed_at",
        F.lit(fmt).alias("format"),
        "header",
        F.col("line_no").cast("long"),
        "fields",
        "positions",
    )
    return heads, rows


def _xlsx_rows(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    books = members.filter(member_format("member") == "xlsx").select("archive", "member", "landed_at", "content")
    out = books.mapInPandas(xlsx_rows, XLSX_ROWS_SCHEMA).withColumn("format", F.lit("xlsx"))
    heads = out.filter(F.col("line_no").isNull()).select(
        "archive", "member", "landed_at", "format", "header", "n_lines", "n_claims"
    )
    rows = out.filter(F.col("line_no").isNotNull() & _readable(F.col("header"))).select(
        "archive", "member", "landed_at", "format", "header", "line_no", "fields", header_positions(F.col("header")).alias("positions")
    )
    return heads, rows


def decode_members(members: DataFrame, formats: tuple[str, ...] = FORMATS) -> tuple[DataFrame, DataFrame]:
    """Decode members of the given formats.

    Returns ``(heads, rows)``: ``heads`` has one row per decoded member with
    its ``header`` (null when none can be read), ``n_lines`` and ``n_claims``
    (data lines of a readable member described as the claims account); ``rows`` one
    row per data line of readable members (a header with every needed
    column) with ``header``, ``line_no`` (from 1) and ``fields``.
    """
    heads, rows = [], []
    for fmt in formats:
        h, r = _xlsx_rows(members) if fmt == "xlsx" else _delimited_rows(members, fmt)
        heads.append(h)
        rows.append(r)
    all_heads, all_rows = heads[0], rows[0]
    for h, r in zip(heads[1:], rows[1:]):
        all_heads = all_heads.unionByName(h)
        all_rows = all_rows.unionByName(r)
    return all_heads, all_rows


def registration_column(header: Column) -> Column:
    """The first registration alias present in a header, exact case; null if none."""
    return F.coalesce(*[F.when(F.array_contains(header, alias), F.lit(alias)) for alias in REGISTRATION_ALIASES])


def missing_columns(header: Column) -> Column:
    """Needed columns absent from a header, as ``reg_id``, ``description``, ``opening``, ``closing``."""
    def has(name: str) -> Column:
        return F.coalesce(F.array_contains(header, name), F.lit(False))  # null if another header cell is blank

    checks = [
        ("reg_id", registration_column(header).isNotNull()),
        ("description", has(DESCRIPTION_COLUMN)),
        ("opening", has(OPENING_COLUMN)),
        ("closing", has(CLOSING_COLUMN)),
    ]
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


def _readable(header: Column) -> Column:
    """A header is readable when present and holding every needed column."""
    return header.isNotNull() & (F.size(missing_columns(header)) == 0)


def header_positions(header: Column) -> Column:
    """1-based position in ``header`` of the column each ledger field is read from (0 or null when absent)."""
    def at(name: Column | str) -> Column:
        return F.array_position(header, F.lit(name) if isinstance(name, str) else name).cast("int")

    return F.struct(
        at(DATE_COLUMN).alias("data"),
        at(registration_column(header)).alias("reg_ans"),
        at(ACCOUNT_CODE_COLUMN).alias("cd_conta"),
        at(DESCRIPTION_COLUMN).alias("descricao"),
        at(OPENING_COLUMN).alias("vl_saldo_inicial"),
        at(CLOSING_COLUMN).alias("vl_saldo_final"),
    )


BOUND_FIELDS = ["data", "reg_ans", "cd_conta", "descricao", "vl_saldo_inicial", "vl_saldo_final"]


def bind_ledger_columns(rows: DataFrame) -> DataFrame:
    """Decoded rows of readable ledger files to canonical ledger-line columns.

    Files lacking a registration, description or balance column have no rows
    here: :func:`decode_members` leaves them out.  Positions come with each
    row from its member's header, worked out once per member.
    """
    fields, positions = F.col("fields"), F.col("positions")

    def value(name: str) -> Column:
        index = positions[name]
        return F.nullif(F.when(index > 0, F.try_element_at(fields, index)), F.lit("")).alias(name)

    return rows.select("archive", "member", "landed_at", "line_no", *[value(n) for n in BOUND_FIELDS], "format")


def scan_ledger_files(members: DataFrame, formats: tuple[str, ...] = FORMATS) -> DataFrame:
    """Ledger lines of every delivered member of the given formats, with ``format``."""
    _, rows = decode_members(members, formats)
    return bind_ledger_columns(rows)


def header_aliases(members: DataFrame) -> DataFrame:
    """Per ledger member with a readable header: the header and the registration column."""
    heads, _ = decode_members(members)
    return heads.filter(F.col("header").isNotNull()).select(
        "archive", "member", "landed_at", "header", registration_column(F.col("header")).alias("reg_column")
    )


def file_status(members: DataFrame) -> DataFrame:
    """One row per member: format, read status, missing columns, data lines and claims lines.

    ``status`` is ``ignored`` (other suffix), ``unreadable`` (no header),
    ``missing_columns`` or ``read``.
    """
    heads, _ = decode_members(members)
    return _status(heads.unionByName(_ignored(members)))


def _ignored(members: DataFrame) -> DataFrame:
    """Heads of the members that are no ledger files."""
    return members.filter(member_format("member").isNull()).select(
        "archive", "member", "landed_at",
        F.lit(None).cast("string").alias("format"), F.lit(None).cast("array<string>").alias("header"),
        F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_claims"),
    )


def _status(heads: DataFrame) -> DataFrame:
    missing = F.when(F.col("header").isNotNull(), missing_columns(F.col("header"))).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("format").isNull(), F.lit("ignored"))
        .when(F.col("header").isNull(), F.lit("unreadable"))
        .when(F.size("missing") > 0, F.lit("missing_columns"))
        .otherwise(F.lit("read"))
    )
    judged = heads.withColumn("missing", missing).withColumn("status", status)
    counts = [F.when(F.col("status") == "read", F.coalesce(n, F.lit(0))).otherwise(F.lit(0)).cast("long").alias(n) for n in ("n_lines", "n_claims")]
    return judged.select("archive", "member", "landed_at", "format", "status", "missing", *counts)


# What a claims line carries beyond its place: registration and both balances.
CLAIMS_FIELDS = ["reg_ans", "vl_saldo_inicial", "vl_saldo_final"]


def read_claims(members: DataFrame) -> DataFrame:
    """One row per member with its head and its claims lines, each file decoded once.

    ``format``, ``header`` and ``n_lines`` describe the file; ``claims`` holds, for a readable
    one, ``line_no`` and :data:`CLAIMS_FIELDS` of its lines of the claims account.
    Checkpoint the result before taking it apart with :func:`claims_lines` and :func:`claims_status`.
    """
    key = ["archive", "member", "landed_at"]
    sheets = []
    for fmt in ("csv", "txt"):
        parse = _parse_line(fmt)
        sheets.append(_delimited_lines(members, fmt).select(*key, F.lit(fmt).alias("format"), "header", F.transform("lines", parse).alias("rows")))
    books = members.filter(member_format("member") == "xlsx").select(*key, "content").mapInPandas(sheet_rows, SHEET_SCHEMA)
    sheets.append(books.select(*key, F.lit("xlsx").alias("format"), F.get("rows", F.lit(0)).alias("header"), "rows"))
    decoded = sheets[0].union(sheets[1]).union(sheets[2]).withColumn("at", header_positions(F.col("header")))

    def value(line: Column, name: str) -> Column:
        return F.nullif(F.when(F.col("at")[name] > 0, F.try_element_at(line, F.col("at")[name])), F.lit(""))

    numbered = F.transform("rows", lambda row, i: F.struct(i.cast("long").alias("line_no"), row.alias("fields")))
    claims = F.filter(numbered, lambda x: (x["line_no"] > 0) & (value(x["fields"], "descricao") == CLAIMS_ACCOUNT))
    bound = F.transform(claims, lambda x: F.struct(x["line_no"], *[value(x["fields"], name).alias(name) for name in CLAIMS_FIELDS]))
    n_lines = F.greatest(F.coalesce(F.size("rows"), F.lit(0)) - 1, F.lit(0)).cast("long")
    read = decoded.select(*key, "format", "header", n_lines.alias("n_lines"), F.when(_readable(F.col("header")), bound).alias("claims"))
    return read.unionByName(_ignored(members).drop("n_claims"), allowMissingColumns=True)


def claims_lines(decoded: DataFrame) -> DataFrame:
    """``archive``, ``member``, ``landed_at``, ``line_no`` and :data:`CLAIMS_FIELDS` of the claims lines of :func:`read_claims`."""
    return decoded.select("archive", "member", "landed_at", F.inline("claims"))


def claims_status(decoded: DataFrame) -> DataFrame:
    """The read status of each member of :func:`read_claims`, as :func:`file_status` gives it."""
    return _status(decoded.withColumn("n_claims", F.coalesce(F.size("claims"), F.lit(0)).cast("long")))
