"""The regulator's operator registry with canonical column names.

Canonical columns: ``ord`` (file position, which decides "first"),
``reg_id``, ``cnpj``, ``legal_name``, ``modality``, ``state`` as filed, plus
the derived keys ``reg_key`` (registration without leading zeros),
``cnpj_digits`` and ``cnpj_valid``.  Validity is computed here, once per
registry row, and travels with the row through every join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sinistral.functions.cnpj import cnpj_digits, cnpj_invalid_reason, cnpj_is_valid
from sinistral.functions.text import registration_key
from sinistral.sources.delimited import computed_once, record_fields, text_records

# Registry file headers that may carry each canonical column, in priority order.
REGISTRY_ALIASES = {
    "reg_id": ("REG_ANS", "REGISTRO_ANS", "CD_REGISTRO_ANS", "REGISTRO_OPERADORA", "RegistroANS"),
    "cnpj": ("CNPJ", "CD_CNPJ"),
    "legal_name": ("Razao_Social", "NM_RAZAO_SOCIAL"),
    "modality": ("Modalidade",),
    "state": ("UF",),
}

# Column names of the staged registry table.
STAGED_COLUMNS = {
    "reg_id": "registro_operadora",
    "cnpj": "cnpj",
    "legal_name": "razao_social",
    "modality": "modalidade",
    "state": "uf",
}

_RECORDS = "array<struct<" + ", ".join(f"{name}: string" for name in REGISTRY_ALIASES) + ">>"

BASE_COLUMNS = ["ord", "reg_id", "cnpj", "legal_name", "modality", "state"]


def with_keys(base: DataFrame) -> DataFrame:
    """Add ``reg_key``, ``cnpj_digits`` and ``cnpj_valid`` to canonical rows."""
    keyed = base.withColumn("reg_key", registration_key("reg_id")).withColumn("cnpj_digits", cnpj_digits("cnpj"))
    return keyed.withColumn("cnpj_valid", cnpj_is_valid("cnpj_digits"))


def canonical_registry(raw: DataFrame) -> DataFrame:
    """Staged registry rows (``operator_registry`` layout) in canonical form."""
    base = raw.select(
        F.col("ord").cast("long").alias("ord"),
        *[F.col(src).cast(StringType()).alias(dst) for dst, src in STAGED_COLUMNS.items()],
    )
    return with_keys(base)


def parse_registry_files(files: DataFrame) -> DataFrame:
    """One row per published file ``(path, published_on, content)``, each decoded once.

    Returns ``path``, ``published_on``, ``status`` (``unreadable`` without a header,
    ``missing_columns`` or ``read``), ``missing`` (the needed columns absent under all their names)
    and ``records``: the data records of a read file in file order, as structs of
    the canonical columns, else an empty list.  One task holds one file.
    """
    # A cast, not a decoder: invalid bytes must not fail the run.
    text = F.regexp_replace(F.col("content").cast("string"), "^\\ufeff", "")

    def position(header: Column, aliases: tuple[str, ...]) -> Column:
        found = [F.nullif(F.array_position(header, alias), F.lit(0)) for alias in aliases]
        return F.coalesce(*found).cast("int")

    def positions(header: Column) -> Column:
        return F.struct(*[position(header, aliases).alias(name) for name, aliases in REGISTRY_ALIASES.items()])

    def judged(lines: Column, header: Column, at: Column) -> Column:
        absent = F.array_compact(F.array(*[F.when(at[name].isNull(), F.lit(name)) for name in REGISTRY_ALIASES]))
        complete = reduce(and_, [at[name].isNotNull() for name in REGISTRY_ALIASES])

        def bound(record: Column) -> Column:
            return computed_once(record_fields(record), lambda fields: F.struct(
                *[F.nullif(F.try_element_at(fields, at[name]), F.lit("")).alias(name) for name in REGISTRY_ALIASES]
            ))

        return F.struct(
            F.when(header.isNull(), "unreadable").when(complete, "read").otherwise("missing_columns").alias("status"),
            F.when(header.isNotNull(), absent).otherwise(F.array().cast("array<string>")).alias("missing"),
            F.when(complete, F.transform(F.slice(lines, F.lit(2), F.size(lines)), bound)).otherwise(F.array().cast(_RECORDS)).alias("records"),
        )

    # Records, header and positions are needed for every record, but worked out once a file.
    file = computed_once(text_records(text), lambda lines: computed_once(
        record_fields(F.get(lines, F.lit(0))), lambda header: computed_once(positions(header), lambda at: judged(lines, header, at))
    ))
    return files.select("path", "published_on", file.alias("file")).select("path", "published_on", "file.*")


def registry_file_rows(parsed: DataFrame) -> DataFrame:
    """``path``, ``published_on``, ``ord`` (from 1 in file order) and the canonical columns of every record of parsed files."""
    # The outer form: for the plain one, files would be parsed once more to leave out those without records.
    each = parsed.select("path", "published_on", F.posexplode_outer("records").alias("at", "record")).filter("at is not null")
    return each.select("path", "published_on", (F.col("at") + 1).cast("long").alias("ord"), "record.*")


def registry_file_status(parsed: DataFrame) -> DataFrame:
    """``path``, ``published_on``, ``status``, ``missing`` and ``n_records`` of parsed files."""
    return parsed.select("path", "published_on", "status", "missing", F.size("records").cast("long").alias("n_records"))


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The published registry file at ``path``, canonical and with keys; ``ord`` is the record's place in it.

    Fails if the file has no header or lacks a needed column.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.lit(None).cast("date").alias("published_on"), "content")
    parsed = parse_registry_files(files)
    problem = F.concat(F.lit("registry file "), "path", F.lit(": "), "status", F.lit(" "), F.array_join("missing", ", "))
    checked = parsed.withColumn("records", F.when(F.col("status") == "read", F.col("records")).otherwise(F.raise_error(problem)))
    return with_keys(registry_file_rows(checked).select(*BASE_COLUMNS))


def registry_quarantine(registry: DataFrame) -> DataFrame:
    """Every canonical row with ``reason``: null when its tax ID is valid, else the first failed check."""
    return registry.select(
        "ord",
        "reg_id",
        "cnpj",
        "cnpj_digits",
        "legal_name",
        "modality",
        "state",
        cnpj_invalid_reason("cnpj", "cnpj_digits").alias("reason"),
    )
