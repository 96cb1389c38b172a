"""Published registry files: aliases, quoted line breaks, file order and the columns a run needs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from sinistral.sources import tables
from sinistral.sources.registry import REGISTRY_ALIASES, parse_registry_files, read_registry_csv, registry_file_rows, registry_file_status
from tests.conftest import data_root

DAY = dt.date(2024, 1, 31)

# Registry files invented for these tests, by name.
FILES = {
    # Alias headers in another order, lost and kept zeros, a name with a separator, a line break and quotes.
    "quoted": 'UF;Razao_Social;CD_CNPJ;RegistroANS;Modalidade\r\n'
    'SP;" ALFA; SAÚDE\r\nde ""Todos"" ";011222;000701;Coop\r\n\r\n'
    ';BETA;"";515;NA\r\n'
    ';BETA;"";515;NA',
    # The registration is read from the first of its names, wherever the columns stand.
    "two": '﻿"RegistroANS";"Nota; livre";REG_ANS;CNPJ;NM_RAZAO_SOCIAL;Razao_Social;Modalidade;UF;UF\nold;x;new;1;second;first;m;SP;RJ\nshort\n',
    # A quote inside a plain field, and one that is never closed, are text.
    "stray": 'REG_ANS;CNPJ;Razao_Social;Modalidade;UF\n1;2;5" tubo;a;b\n2;2;"aberta;a;b\n3;2;c;a;b\n',
    "header only": "REG_ANS;CNPJ;Razao_Social;Modalidade;UF\n",
    "no tax id": "REG_ANS;cnpj;Razao_Social;Modalidade\n1;2;3;4\n",
    "empty": "",
    "blank": "﻿\r\n\r\n",
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(name, DAY, bytearray(text.encode())) for name, text in FILES.items()]
    return parse_registry_files(spark.createDataFrame(rows, "path string, published_on date, content binary")).cache()


def test_records_keep_their_text_and_order(parsed):
    rows = registry_file_rows(parsed).orderBy("path", "ord").collect()
    assert [tuple(r)[2:] for r in rows if r.path == "quoted"] == [
        (1, "000701", "011222", ' ALFA; SAÚDE\r\nde "Todos" ', "Coop", "SP"),
        (2, "515", None, "BETA", "NA", None),
        (3, "515", None, "BETA", "NA", None),
    ]
    assert [tuple(r)[2:] for r in rows if r.path == "two"] == [(1, "new", "1", "first", "m", "SP"), (2, None, None, None, None, None)]
    assert [(r.reg_id, r.legal_name, r.state) for r in rows if r.path == "stray"] == [("1", '5" tubo', "b"), ("2", '"aberta', "b"), ("3", "c", "b")]
    assert {r.path for r in rows} == {"quoted", "two", "stray"}


def test_status_names_the_missing_columns(parsed):
    status = {r.path: (r.status, r.missing, r.n_records) for r in registry_file_status(parsed).collect()}
    assert status == {
        "quoted": ("read", [], 3), "two": ("read", [], 2), "stray": ("read", [], 3), "header only": ("read", [], 0),
        "no tax id": ("missing_columns", ["cnpj", "state"], 0), "empty": ("unreadable", [], 0), "blank": ("unreadable", [], 0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_files_equal_a_plain_reader(spark, scale):
    files = tables.registry_files(spark, os.path.join(data_root(), scale))
    want = []
    for file in files.collect():
        records = [r for r in csv.reader(io.StringIO(bytes(file.content).decode("utf-8-sig"), newline=""), delimiter=";") if r]
        names = [next((a for a in aliases if records and a in records[0]), None) for aliases in REGISTRY_ALIASES.values()]
        if None not in names:
            at = [records[0].index(name) for name in names]
            want += [(file.path, file.published_on, i, *(r[k] or None for k in at)) for i, r in enumerate(records[1:], 1)]
    assert sorted(map(tuple, registry_file_rows(parse_registry_files(files)).collect()), key=str) == sorted(want, key=str)
    assert len(want) > 100


def test_one_file_with_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cadastro.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(FILES["quoted"])
    rows = read_registry_csv(spark, path).orderBy("ord").collect()
    assert [(r.ord, r.reg_key, r.cnpj_valid) for r in rows] == [(1, "701", False), (2, "515", False), (3, "515", False)]
    with open(path, "w", encoding="utf-8") as file:
        file.write(FILES["no tax id"])
    with pytest.raises(Exception, match="missing_columns cnpj, state"):
        read_registry_csv(spark, path).select(F.count("*")).collect()


def test_a_file_is_taken_apart_once_however_many_records_it_has(spark):
    records = [f'"{i:06d}";"{i}";"NOME ""{i}"";SA";"Coop";"SP"' for i in range(20_000)]
    text = "\r\n".join(['"REG_ANS";"CNPJ";"Razao_Social";"Modalidade";"UF"', *records])
    files = spark.createDataFrame([("many", DAY, bytearray(text.encode()))], "path string, published_on date, content binary")
    rows = registry_file_rows(parse_registry_files(files))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("cast(content") == 1
    want = (F.col("reg_id").cast("long") == F.col("ord") - 1) & (F.col("legal_name") == F.format_string('NOME "%d";SA', F.col("ord") - 1))
    assert rows.agg(F.count("*"), F.count_if(want)).first() == (20_000, 20_000)
