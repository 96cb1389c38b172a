"""Member-file decoding: a plain-Python decoder on the staged tables, and hand-built files.

The staged comparison decodes every delimited member a second way, with the
standard library's csv module, and expects the Spark scan to give exactly
those lines.  The hand-built members cover byte-order marks, CRLF, quoting,
header drift, missing columns, empty and broken files and a workbook written
here, whose rows must come back unchanged.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sinistral.constants import CLAIMS_ACCOUNT, REGISTRATION_ALIASES
from sinistral.sources import members as M
from sinistral.sources import tables
from tests.conftest import data_root

LINE_FIELDS = ["data", "reg_ans", "cd_conta", "descricao", "vl_saldo_inicial", "vl_saldo_final"]
HEADER_OF = {
    "data": "DATA",
    "cd_conta": "CD_CONTA",
    "descricao": "DESCRICAO",
    "vl_saldo_inicial": "VL_SALDO_INICIAL",
    "vl_saldo_final": "VL_SALDO_FINAL",
}
BOM = "ï»¿"


def _plain_lines(content: bytes) -> list[str]:
    text = content.decode("latin-1")
    if text.startswith(BOM):
        text = text[len(BOM) :]
    return [line for line in re.split(r"\r?\n", text) if line != ""]


def _unquote(name: str) -> str:
    return name[1:-1] if len(name) >= 2 and name[0] == '"' and name[-1] == '"' else name


def decode_plainly(content: bytes, fmt: str) -> list[tuple]:
    """(line_no, *LINE_FIELDS) of one delimited member, or [] when it is not a ledger."""
    lines = _plain_lines(content)
    if not lines:
        return []
    header = lines[0].split("\t") if fmt == "txt" else [_unquote(h) for h in lines[0].split(";")]
    reg = next((a for a in REGISTRATION_ALIASES if a in header), None)
    needed = [reg, HEADER_OF["descricao"], HEADER_OF["vl_saldo_inicial"], HEADER_OF["vl_saldo_final"]]
    if any(n is None or n not in header for n in needed):
        return []
    if fmt == "txt":
        records = [line.split("\t") for line in lines[1:]]
    else:
        records = [next(csv.reader([line], delimiter=";", quotechar='"', doublequote=True)) for line in lines[1:]]
    names = {**HEADER_OF, "reg_ans": reg}

    def value(record, field):
        name = names[field]
        if name not in header:
            return None
        i = header.index(name)
        v = record[i] if i < len(record) else None
        return v if v != "" else None

    return [(n, *[value(r, f) for f in LINE_FIELDS]) for n, r in enumerate(records, start=1)]


def plain_scan(rows, fmt: str) -> list[tuple]:
    out = []
    for r in rows:
        if r.member.endswith(f".{fmt}"):
            for line in decode_plainly(bytes(r.content), fmt):
                out.append((r.archive, r.member, r.landed_at, *line))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fmt", ["csv", "txt"])
def test_delimited_scan_matches_plain_decoder(spark, scale, fmt):
    data_dir = os.path.join(data_root(), scale)
    members = tables.archive_members(spark, data_dir)
    got = M.scan_ledger_files(members, (fmt,)).select("archive", "member", "landed_at", "line_no", *LINE_FIELDS)
    got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
    expected = plain_scan(members.collect(), fmt)
    assert len(got_rows) == len(expected)
    assert got_rows == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_header_aliases_match_plain_decoder(spark, scale):
    members = tables.archive_members(spark, os.path.join(data_root(), scale))
    got = {(r.archive, r.member, r.landed_at): (list(r.header), r.reg_column) for r in M.header_aliases(members).collect()}
    expected = {}
    for r in members.collect():
        fmt = next((f for f in ("csv", "txt") if r.member.endswith(f".{f}")), None)
        lines = _plain_lines(bytes(r.content)) if fmt else []
        if lines:
            header = lines[0].split("\t") if fmt == "txt" else [_unquote(h) for h in lines[0].split(";")]
            reg = next((a for a in REGISTRATION_ALIASES if a in header), None)
            expected[(r.archive, r.member, r.landed_at)] = (header, reg)
    delimited = {k: v for k, v in got.items() if not k[1].endswith(".xlsx")}
    assert delimited == expected


LANDED = dt.datetime(2025, 10, 5, 12, 0, 0)


def _sheet_cell(ref: str, value) -> str:
    return "" if value is None else f'<c r="{ref}"><v>{value}</v></c>'


def build_workbook(rows: list[list]) -> bytes:
    """A minimal one-sheet workbook; strings go to the shared-string table, None leaves a cell out."""
    strings: list[str] = []
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if isinstance(value, str):
                if value not in strings:
                    strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{strings.index(value)}</v></c>')
            else:
                cells.append(_sheet_cell(ref, value))
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{ns}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    shared = "".join(f"<si><t>{s}</t></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0" encoding="UTF-8"?><Types/>')
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{ns}" xmlns:r="{rel_ns}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{shared}</sst>')
    return buf.getvalue()


CLAIMS = "Despesas com Eventos / Sinistros"

# Invented member files, one per case the decoder must handle.
CSV_BOM_CRLF = (
    BOM + 'CD_CONTA;"REG_ANS";DESCRICAO;VL_SALDO_FINAL;VL_SALDO_INICIAL;DATA\r\n'
    f'41;000701;"{CLAIMS}";"1.234,56";0;2025-07-01\r\n'
    '42;"515";"Outras; com ponto e vírgula";;" 10,00 ";01/07/2025\r\n'
    '43;701;"Diz ""isto""";5;-;\r\n'
).encode("latin-1")
TSV_ALIAS = (
    "DATA\tCD_REG_ANS\tCD_CONTA\tDESCRICAO\tVL_SALDO_INICIAL\tVL_SALDO_FINAL\n"
    f"2025-07-01\t000515\t41\t{CLAIMS}\t0\tn/d\n"
).encode("latin-1")
CSV_NO_CLOSING = "REG_ANS;DESCRICAO;VL_SALDO_INICIAL\n701;x;1\n".encode("latin-1")
WORKBOOK = build_workbook(
    [
        ["REGISTRO_OPERADORA", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL", "DATA"],
        ["000701", CLAIMS, "0", "99,90", "2025-07-01"],
        ["000515", None, 12.5, "abc", None],
    ]
)

INVENTED = [
    ("3T2025.zip", "a/ledger.csv", CSV_BOM_CRLF),
    ("3T2025.zip", "b.txt", TSV_ALIAS),
    ("3T2025.zip", "c.csv", CSV_NO_CLOSING),
    ("3T2025.zip", "d.txt", b""),
    ("3T2025.zip", "e.CSV", CSV_BOM_CRLF),
    ("3T2025.zip", "f.xlsx", WORKBOOK),
    ("3T2025.zip", "g.xlsx", bytes(range(256)) * 4),
    ("3T2025.zip", "h.pdf", b"%PDF-1.4"),
]


@pytest.fixture()
def invented_members(spark):
    rows = [(a, m, LANDED, c) for a, m, c in INVENTED]
    return spark.createDataFrame(rows, "archive string, member string, landed_at timestamp, content binary")


def test_invented_members_decode_to_expected_lines(invented_members):
    got = M.scan_ledger_files(invented_members).select("member", "line_no", *LINE_FIELDS, "format").collect()
    assert sorted(tuple(r) for r in got) == sorted(
        [
            ("a/ledger.csv", 1, "2025-07-01", "000701", "41", CLAIMS, "0", "1.234,56", "csv"),
            ("a/ledger.csv", 2, "01/07/2025", "515", "42", "Outras; com ponto e vírgula", " 10,00 ", None, "csv"),
            ("a/ledger.csv", 3, None, "701", "43", 'Diz "isto"', "-", "5", "csv"),
            ("b.txt", 1, "2025-07-01", "000515", "41", CLAIMS, "0", "n/d", "txt"),
            ("f.xlsx", 1, "2025-07-01", "000701", None, CLAIMS, "0", "99,90", "xlsx"),
            ("f.xlsx", 2, None, "000515", None, None, "12.5", "abc", "xlsx"),
        ]
    )


def test_invented_members_status(invented_members):
    got = {
        r.member: (r.format, r.status, list(r.missing), r.n_lines, r.n_claims)
        for r in M.file_status(invented_members).collect()
    }
    assert got == {
        "a/ledger.csv": ("csv", "read", [], 3, 1),
        "b.txt": ("txt", "read", [], 1, 1),
        "c.csv": ("csv", "missing_columns", ["closing"], 0, 0),
        "d.txt": ("txt", "unreadable", [], 0, 0),
        "e.CSV": (None, "ignored", [], 0, 0),
        "f.xlsx": ("xlsx", "read", [], 2, 1),
        "g.xlsx": ("xlsx", "unreadable", [], 0, 0),
        "h.pdf": (None, "ignored", [], 0, 0),
    }


def test_latest_delivery_replaces_earlier_one(spark):
    earlier = (CSV_NO_CLOSING.decode("latin-1").replace("VL_SALDO_INICIAL", "VL_SALDO_INICIAL;VL_SALDO_FINAL").replace("1\n", "1;2\n")).encode("latin-1")
    later = earlier.replace(b"1;2", b"1;3")
    rows = [
        ("3T2025.zip", "x.csv", LANDED, earlier),
        ("3T2025.zip", "x.csv", LANDED + dt.timedelta(days=30), later),
    ]
    members = spark.createDataFrame(rows, "archive string, member string, landed_at timestamp, content binary")
    lines = M.scan_ledger_files(M.latest_deliveries(members)).collect()
    assert [(r.landed_at, r.vl_saldo_final) for r in lines] == [(LANDED + dt.timedelta(days=30), "3")]


def test_claims_decoded_once_equal_the_full_scan(spark):
    """Heads and claims lines of one decoding equal the file status and the claims lines of the scan."""
    members = tables.archive_members(spark, os.path.join(data_root(), "odd"))
    decoded = M.read_claims(members).cache()
    scanned = M.scan_ledger_files(members).filter(F.col("descricao") == CLAIMS_ACCOUNT)
    lines = M.claims_lines(decoded)
    assert lines.count() > 100 and lines.exceptAll(scanned.select(*lines.columns)).isEmpty() and scanned.select(*lines.columns).exceptAll(lines).isEmpty()
    assert Counter(map(str, M.claims_status(decoded).collect())) == Counter(map(str, M.file_status(members).collect()))


def test_quoted_header_binds_like_a_data_line(spark):
    """A made-up file with the separator and quotes inside header and data fields."""
    text = '"Nota; ""livre""";REG_ANS;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"a; b";701;"x;y";1,00;"2,00"\n'
    when = dt.datetime(2025, 1, 1)
    members = spark.createDataFrame([("1T2025.zip", "a.csv", when, bytearray(text.encode("latin-1")))], "archive string, member string, landed_at timestamp, content binary")
    row = M.scan_ledger_files(members).first()
    assert (row.reg_ans, row.descricao, row.vl_saldo_inicial, row.vl_saldo_final) == ("701", "x;y", "1,00", "2,00")
    assert M.header_aliases(members).first().header[0] == 'Nota; "livre"'
