"""Dealer CSV uploads, stored one row per line, parsed on the executors.

Each file's line 1 is its header. Lines are matched to their header by a join
on file_name (a large file is a hot key; adaptive skew-join handling splits
it), then split, checked and typed with built-in expressions. Nothing is
inferred from the data at load time: the schema is fixed per file kind, and a
line that does not fit is quarantined with a reason instead of failing the
load.

Rules: one trailing carriage return is dropped from every line and a leading
byte-order mark from line 1. A header is valid when its names, trimmed,
lower-cased and with runs of other characters turned into '_', equal the
expected names in order. A data line is blank when empty; otherwise it loads
when it has exactly as many fields as expected (comma-separated, double-quote
quoting), the key is a 64-bit integer and the numbers are empty or 32-bit
integers. Empty fields become null; text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.csvtext import (
    as_int32,
    as_int64,
    drop_bom,
    drop_trailing_cr,
    is_decimal_text,
    is_integer_text,
    normalize_name,
    split_fields,
)

# Expected normalised header names of the two kinds of upload.
LEADS_HEADER = ["user_id", "gender", "age", "estimatedsalary", "purchased"]
SCORE_HEADER = ["user_id", "gender", "age", "estimatedsalary"]
KINDS = {"leads": ("/leads-", LEADS_HEADER), "score": ("/score-", SCORE_HEADER)}

LOADED = "loaded"
BLANK = "blank"
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"


def file_kind(file_name: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, (marker, _) in KINDS.items():
        kind = F.when(file_name.contains(marker), F.lit(name)).otherwise(kind)
    return kind


def _expected(kind: Column) -> Column:
    return F.when(kind == "leads", F.array(*map(F.lit, LEADS_HEADER))).when(
        kind == "score", F.array(*map(F.lit, SCORE_HEADER))
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: kind, raw header, names and validity."""
    first = lines.where(F.col("line_no") == 1)
    raw = drop_trailing_cr(F.col("line"))
    names = F.transform(F.split(drop_bom(raw), ",", -1), normalize_name)
    kind = file_kind(F.col("file_name"))
    valid = (F.size(F.array_distinct(names)) == F.size(names)) & (names == _expected(kind))
    return first.select(
        "file_name",
        kind.alias("kind"),
        raw.alias("raw_header"),
        names.alias("column_names"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def classify_lines(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every data line (line_no > 1) of a leads or score file with its status.

    ``known`` has the files' ``headers``; without it, they are looked for in ``lines``.

    Columns: file_name, line_no, loaded_at, kind, text (line without its
    carriage return), fields, status, plus typed user_id, gender, age,
    estimated_salary and purchased (null unless loaded).
    """
    head = (headers(lines) if known is None else known).select("file_name", "kind", F.col("valid").alias("_valid"))
    data = lines.where(F.col("line_no") > 1).withColumn("text", drop_trailing_cr(F.col("line")))
    joined = data.join(head, "file_name", "left").withColumn(
        "kind", F.coalesce(F.col("kind"), file_kind(F.col("file_name")))
    )
    joined = joined.where(F.col("kind").isNotNull())
    fields = split_fields(F.col("text"))
    f = F.col("fields")
    expected = F.when(F.col("kind") == "leads", len(LEADS_HEADER)).otherwise(len(SCORE_HEADER))

    def field(i: int) -> Column:
        return F.when(F.size(f) > i, f[i])

    def empty_or_int32(i: int) -> Column:
        return (field(i) == "") | as_int32(field(i)).isNotNull()

    numbers_ok = (
        as_int64(field(0)).isNotNull()
        & empty_or_int32(2)
        & empty_or_int32(3)
        & ((F.col("kind") == "score") | empty_or_int32(4))
    )
    status = (
        F.when(F.col("text") == "", F.lit(BLANK))
        .when(~F.coalesce(F.col("_valid"), F.lit(False)), F.lit(BAD_HEADER))
        .when(F.size(f) != expected, F.lit(FIELD_COUNT))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .otherwise(F.lit(LOADED))
    )
    loaded = F.col("status") == LOADED

    def typed(i: int, convert=lambda v: v) -> Column:
        return F.when(loaded & (field(i) != ""), convert(field(i)))

    return (
        joined.withColumn("fields", fields)
        .withColumn("status", status)
        .select(
            "file_name",
            "line_no",
            "loaded_at",
            "kind",
            "text",
            "fields",
            "status",
            typed(0, as_int64).alias("user_id"),
            typed(1).alias("gender"),
            typed(2, as_int32).alias("age"),
            typed(3, as_int32).alias("estimated_salary"),
            F.when(F.col("kind") == "leads", typed(4, as_int32)).alias("purchased"),
        )
    )


def loaded_rows(classified: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the lines of ``kind`` that load."""
    cols = ["file_name", "line_no", "user_id", "gender", "age", "estimated_salary"]
    if kind == "leads":
        cols.append("purchased")
    return classified.where((F.col("kind") == kind) & (F.col("status") == LOADED)).select(*cols)


def quarantined(classified: DataFrame) -> DataFrame:
    """Non-blank data lines that do not load, with the reason."""
    return classified.where(~F.col("status").isin(LOADED, BLANK)).select(
        "file_name", "line_no", F.col("text").alias("line"), F.col("status").alias("reason")
    )


def load_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per upload file: data, blank, loaded, malformed and repeated lines.

    A data line that repeats the header counts as repeated, too. Repeats are
    counted per (file, text) first, so a file full of one line
    combines map-side. Files with a header and no data lines report zeros.
    """
    files = (
        lines.where(file_kind(F.col("file_name")).isNotNull())
        .groupBy("file_name")
        .agg(F.first("loaded_at").alias("loaded_at"))
    )
    header = lines.where((F.col("line_no") == 1) & file_kind(F.col("file_name")).isNotNull()).select(
        "file_name", drop_trailing_cr(F.col("line")).alias("text"), F.lit(None).alias("status"), F.lit(1).alias("header")
    )
    every = classified.select("file_name", "text", "status", F.lit(0).alias("header")).union(header)
    per_text = every.groupBy("file_name", "text").agg(
        F.sum(1 - F.col("header")).alias("copies"),
        F.max("header").alias("header"),
        F.sum(F.when(F.col("status") == LOADED, 1).otherwise(0)).alias("loaded"),
        F.sum(F.when(F.col("status") == BLANK, 1).otherwise(0)).alias("blank"),
    )
    per_file = per_text.groupBy("file_name").agg(
        F.sum("copies").alias("data_lines"),
        F.sum("blank").alias("blank_lines"),
        F.sum("loaded").alias("loaded_rows"),
        (F.sum("copies") - F.sum("loaded") - F.sum("blank")).alias("malformed_lines"),
        F.sum(F.when(F.col("text") != "", F.col("copies") + F.col("header") - 1).otherwise(0)).alias("repeated_lines"),
    )
    counts = ["data_lines", "blank_lines", "loaded_rows", "malformed_lines", "repeated_lines"]
    return files.join(per_file, "file_name", "left").select(
        "file_name", "loaded_at", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Per file and header position: the narrowest type that fits every value.

    'int' when every non-empty value is a 32-bit integer, else 'bigint' for
    64 bits, else 'double' for decimal numbers, else 'string'; a column with
    no non-empty value is 'string'.
    """
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(drop_bom(drop_trailing_cr(F.col("line")))).alias("names")
    )
    data = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", drop_trailing_cr(F.col("line")).alias("text"))
        .where(F.col("text") != "")
        .select("file_name", split_fields(F.col("text")).alias("values"))
    )
    width = first.select("file_name", F.size("names").alias("width"))
    fitting = data.join(width, "file_name").where(F.size("values") == F.col("width"))
    cells = fitting.select("file_name", F.posexplode("values").alias("pos", "value")).where(F.col("value") != "")
    v = F.col("value")
    flags = cells.groupBy("file_name", "pos").agg(
        F.bool_and(as_int32(v).isNotNull()).alias("all_int"),
        F.bool_and(as_int64(v).isNotNull()).alias("all_bigint"),
        F.bool_and(is_decimal_text(v) | is_integer_text(v)).alias("all_double"),
    )
    columns = first.select("file_name", F.posexplode("names").alias("pos", "name"))
    typed = columns.join(flags, ["file_name", "pos"], "left")
    inferred = (
        F.when(F.col("all_int"), "int")
        .when(F.col("all_bigint"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    return typed.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.trim(F.col("name")).alias("column_name"),
        inferred.alias("inferred_type"),
    )
