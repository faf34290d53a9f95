"""Delimited catalog exports stored one physical line per row.

Lines are parsed with Spark's own CSV field parser (``from_csv``), so quoting,
doubled quotes and separators inside quotes are handled in the JVM. Files are
rebuilt only by ``file_name`` and ``line_no``; no file is ever held whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DelimitedFormat:
    name_pattern: str      # regex on file_name selecting the files of this format
    separator: str
    columns: tuple         # data columns, by position


# The two export formats: semicolon catalogue files and comma feed files.
CATALOG_EXPORT = DelimitedFormat(
    r"^exports/catalogo_.*\.csv$", ";",
    ("codigo", "descricao", "marca", "categoria", "preco", "estoque", "atualizado_em"),
)
FEED_EXPORT = DelimitedFormat(
    r"^exports/feed_.*\.csv$", ",",
    ("sku", "title", "brand", "price", "stock", "updated"),
)

_BOM = "\ufeff"


def _clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^" + _BOM, "")).otherwise(no_cr)


def _fields(text: Column, fmt: DelimitedFormat) -> Column:
    schema = ", ".join(f"`{c}` string" for c in fmt.columns)
    return F.from_csv(text, schema, {"sep": fmt.separator, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def lines_of(lines: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """Non-blank lines of the format's files, cleaned: file_name, line_no, text."""
    return lines.where(F.col("file_name").rlike(fmt.name_pattern)).select(
        "file_name", "line_no", _clean_line(F.col("line"), F.col("line_no")).alias("text")
    ).where(F.col("text") != "")


def parse_rows(lines: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """One row per data line (after the header on line 1): file_name, line_no and the
    format's columns as text, empty and missing fields NULL, extra fields dropped."""
    data = lines_of(lines, fmt).where(F.col("line_no") > 1)
    parsed = data.select("file_name", "line_no", _fields(F.col("text"), fmt).alias("f"))
    return parsed.select(
        "file_name", "line_no", *[F.nullif(F.col(f"f.{c}"), F.lit("")).alias(c) for c in fmt.columns]
    )


def headers(lines: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """Each file's header names, in position order."""
    head = lines_of(lines, fmt).where(F.col("line_no") == 1)
    parsed = head.select("file_name", _fields(F.col("text"), fmt).alias("f"))
    return parsed.select("file_name", F.array(*[F.col(f"f.{c}") for c in fmt.columns]).alias("names"))


def rows_as_json(lines: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """Each data line as one JSON object keyed by its file's header names; NULL
    fields are omitted."""
    rows = parse_rows(lines, fmt)
    values = F.array(*[F.col(c) for c in fmt.columns])
    pairs = F.filter(
        F.arrays_zip(F.col("names").alias("k"), values.alias("v")),
        lambda p: p["k"].isNotNull() & p["v"].isNotNull(),
    )
    return rows.join(headers(lines, fmt), "file_name").select(
        "file_name", "line_no", F.to_json(F.map_from_entries(pairs)).alias("json")
    )
