"""Readers and parsers of the three branch feeds.

A feed reaches ledgerline in one of two shapes:

* landing files (``landing/proc_date=D/ventas_santiago-NNN.csv`` and so on), read with
  Spark's native CSV, text and Parquet readers; or
* line tables that keep each landed text line with its file name and 1-based line
  number (``proc_date, file_name, line_no, line``), and a row table for Lima.

Both shapes are parsed by the same Column expressions, so the strict and lenient scans
agree. Every parsed frame carries ``problem``: null for a usable line, otherwise the
label of its structural fault (fewer than four CSV fields, not one JSON object, a
missing JSON key). Strict scans fail on any such line; lenient ones set it aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import python_float_text, trim_blanks
from ledgerline.schemas import (
    BUENOS_AIRES_KEYS,
    PROBLEM_MISSING_KEY,
    PROBLEM_NOT_JSON_OBJECT,
    PROBLEM_TOO_FEW_FIELDS,
    SANTIAGO_FIELDS,
)

_CSV_SCHEMA = ", ".join(f"{name} STRING" for name in SANTIAGO_FIELDS)
# A closed double-quoted section, doubled quotes inside (unrolled, no backtracking).
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields of one CSV line.

    Closed quoted sections are removed first (their commas are data), then an unclosed
    quote swallows the rest of the line into its field, as a CSV reader does.
    """
    without_quoted = F.regexp_replace(line, _QUOTED, "")
    without_open = F.regexp_replace(without_quoted, '".*+$', "")
    return F.length(without_open) - F.length(F.replace(without_open, F.lit(","), F.lit(""))) + 1


def _csv_values(line: Column) -> Column:
    """The four fields of a CSV line, plus ``_corrupt_record`` set when the parser found a
    number of fields other than four."""
    return F.from_csv(
        line,
        f"{_CSV_SCHEMA}, _corrupt_record STRING",
        {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )


def parse_santiago_lines(lines: DataFrame) -> DataFrame:
    """Santiago CSV lines to the four declared string fields, by position.

    Line 1 of every file is its header and is skipped by position, whatever it says.
    Fields are kept exactly (no trimming); an empty field is ''; fields after the fourth
    are ignored. Adds ``problem`` = ``too_few_fields`` for a line with under four fields.
    """
    data = lines.filter(F.col("line_no") > 1)
    keep = [c for c in data.columns if c != "line"]
    # Parse each line once into a struct, then read the fields from it.
    parsed = data.select(*keep, "line", _csv_values(F.col("line")).alias("_csv"))
    # Only lines the parser flagged can be short, so the field count runs on those alone.
    flagged = F.col("_csv._corrupt_record").isNotNull()
    # A blank line has one field, but the parser takes it for no record at all.
    short = (flagged & (csv_field_count(F.col("line")) < 4)) | (trim_blanks("line") == "")
    problem = F.when(short, F.lit(PROBLEM_TOO_FEW_FIELDS))
    return parsed.select(
        *keep,
        *[F.coalesce(F.col("_csv")[f], F.lit("")).alias(f) for f in SANTIAGO_FIELDS],
        F.col("line"),
        problem.alias("problem"),
    )


def json_kind(value: Column, value_type: Column) -> Column:
    """JSON type of a variant value: number, string, boolean, null (or object/array).

    ``value_type`` is ``schema_of_variant(value)``, computed once beforehand.
    """
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(value_type == F.lit("STRING"), F.lit("string"))
        .when(value_type == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(value_type.startswith("OBJECT"), F.lit("object"))
        .when(value_type.startswith("ARRAY"), F.lit("array"))
        .when(value.isNotNull(), F.lit("number"))
    )


_JSON_KEYS = ", ".join(f"{key} VARIANT" for key in BUENOS_AIRES_KEYS)


def json_total_text(value: Column, value_type: Column, token: Column) -> Column:
    """Text of the mixed-type amount, spelt as Python's ``str`` of the decoded value.

    ``value_type`` is ``schema_of_variant(value)`` and ``token`` the value as JSON text, both
    computed once beforehand; the token of a whole number keeps all its digits.
    Strings keep their decoded text, ``true`` becomes ``True``, null becomes ``None``. A
    number written with a point or an exponent is a float to Python (``61685.00`` gives
    ``61685.0``) and takes Python's float spelling; other numbers keep their digits.
    """
    is_float = token.rlike("[.eE]")
    return (
        F.when(F.is_variant_null(value), F.lit("None"))
        .when(value_type == F.lit("BOOLEAN"), F.when(F.variant_get(value, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(value_type == F.lit("STRING"), F.variant_get(value, "$", "string"))
        .when(value_type.startswith("OBJECT") | value_type.startswith("ARRAY"), F.to_json(value))
        .when(is_float, python_float_text(F.variant_get(value, "$", "double")))
        # Python reads -0 as the integer 0.
        .otherwise(F.when(token == "-0", F.lit("0")).otherwise(token))
    )


def json_number_token(line: Column) -> Column:
    """The line's own ``total`` as JSON text (not one inside a nested object)."""
    return F.from_json(line, "total STRING")["total"]


def json_object_shape(line: Column) -> Column:
    """True when a line is exactly one JSON object.

    As the first of two elements of an array, the line must end where its object ends: a
    second object or trailing text makes the array invalid or longer.
    """
    elements = F.from_json(F.concat(F.lit("["), line, F.lit(",0]")), "array<string>")
    return F.coalesce((F.size(elements) == 2) & F.get(elements, F.lit(0)).startswith("{"), F.lit(False))


def parse_json_fields(line: Column) -> dict[str, Column]:
    """The required keys of one JSON line as variants; the last value of a repeated key counts."""
    fields = F.from_json(line, _JSON_KEYS)
    return {k: fields[k] for k in BUENOS_AIRES_KEYS}


def parse_buenos_aires_lines(lines: DataFrame) -> DataFrame:
    """Buenos Aires JSON lines to ``tx_id, sucursal, total, timestamp`` as text.

    Key order is free and extra keys are ignored. ``total`` is a number, a string, a
    boolean or null on the wire and becomes text (null as ``None``); the other keys keep
    null as null. Adds ``problem``: ``not_json_object`` for a line that is not one JSON
    object, ``missing_key`` for an object lacking one of the four keys.

    Each line is parsed once into a variant column; the keys are then read from it in a
    second projection, so the JSON text is not parsed again for every derived field.
    """
    keep = [c for c in lines.columns if c != "line"]
    parsed = lines.select(*keep, "line", F.from_json("line", _JSON_KEYS).alias("_v"))
    with_keys = parsed.select(
        *keep,
        "line",
        json_object_shape(F.col("line")).alias("_object"),
        *[F.col("_v")[k].alias(f"_k_{k}") for k in BUENOS_AIRES_KEYS],
    )
    missing = None
    for k in BUENOS_AIRES_KEYS:
        cond = F.col(f"_k_{k}").isNull()
        missing = cond if missing is None else (missing | cond)
    problem = F.when(~F.col("_object"), F.lit(PROBLEM_NOT_JSON_OBJECT)).when(missing, F.lit(PROBLEM_MISSING_KEY))
    typed = with_keys.select(
        "*",
        F.schema_of_variant(F.col("_k_total")).alias("_total_type"),
        json_number_token(F.col("line")).alias("_total_token"),
    )
    return typed.select(
        *keep,
        F.variant_get(F.col("_k_tx_id"), "$", "string").alias("tx_id"),
        F.variant_get(F.col("_k_sucursal"), "$", "string").alias("sucursal"),
        json_total_text(F.col("_k_total"), F.col("_total_type"), F.col("_total_token")).alias("total"),
        F.variant_get(F.col("_k_timestamp"), "$", "string").alias("timestamp"),
        F.col("line"),
        problem.alias("problem"),
    )


def require_well_formed(parsed: DataFrame, feed: str) -> DataFrame:
    """Fail the job on a structurally broken line; drop the helper columns.

    The check is a filter, so it runs whatever columns a later step keeps (a count
    included). Its condition holds the always-true ``spark_partition_id() >= 0``, which
    makes it non-deterministic: the optimizer then keeps it where it is instead of
    pushing it below joins or filters upstream, where it would meet lines that the
    caller meant to remove first.
    """
    where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    failure = F.raise_error(F.concat(F.lit(f"broken {feed} line ("), F.col("problem"), F.lit(") at "), where))
    pinned = F.spark_partition_id() >= F.lit(0)
    guard = F.when(F.col("problem").isNotNull() & pinned, failure).otherwise(F.lit(True)).cast("boolean")
    return parsed.filter(guard).drop("problem", "line")


def usable_lines(parsed: DataFrame) -> DataFrame:
    """Lenient counterpart of :func:`require_well_formed`: keep only sound lines."""
    return parsed.filter(F.col("problem").isNull()).drop("problem", "line")


# Landing files -------------------------------------------------------------------------


def _file_name() -> Column:
    return F.col("_metadata.file_path")


SANTIAGO_FILE_SCHEMA = f"{_CSV_SCHEMA}, _corrupt_record STRING"


def santiago_csv_reader(reader):
    """Configure a (batch or streaming) reader for Santiago CSV files: declared schema,
    header line dropped, raw text kept for lines whose field count is not four."""
    return (
        reader.option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
    )


def santiago_from_csv_reader(raw: DataFrame, keep=()) -> DataFrame:
    """Frames read by :func:`santiago_csv_reader` in the shape of :func:`parse_santiago_lines`.

    ``line_no`` is not known for files and is null. ``line`` is the raw text for the lines
    the reader flagged and the four fields joined for the others (the reader keeps no raw
    text of sound lines; referencing the fields also keeps a scan that only needs flagged
    lines a valid CSV query).
    """
    corrupt = F.col("_corrupt_record")
    problem = F.when(corrupt.isNotNull() & (csv_field_count(corrupt) < 4), F.lit(PROBLEM_TOO_FEW_FIELDS))
    return raw.select(
        *keep,
        _file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in SANTIAGO_FIELDS],
        F.coalesce(corrupt, F.concat_ws(",", *[F.col(f) for f in SANTIAGO_FIELDS])).alias("line"),
        problem.alias("problem"),
    )


def blank_santiago_lines(lines: DataFrame, keep=()) -> DataFrame:
    """Blank lines of Santiago files read as text, in the shape of :func:`parse_santiago_lines`.

    The CSV reader skips blank lines, so this second, text-only scan brings them back as the
    short lines they are, in batch reads and in streams. One scan cannot serve both: a text scan
    does not know which line of a file is its header.
    """
    return lines.where(trim_blanks("value") == "").select(
        *keep,
        _file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        *[F.lit("").alias(f) for f in SANTIAGO_FIELDS],
        F.col("value").alias("line"),
        F.lit(PROBLEM_TOO_FEW_FIELDS).alias("problem"),
    )


def read_santiago_files(spark: SparkSession, path: str) -> DataFrame:
    """Santiago CSV landing files, parsed like :func:`parse_santiago_lines`.

    Spark's CSV reader drops line 1 of each file (the header) and keeps the raw text of
    any line whose field count is not four; that text decides whether it is short.
    """
    raw = santiago_csv_reader(spark.read.schema(SANTIAGO_FILE_SCHEMA)).csv(path)
    return santiago_from_csv_reader(raw).unionByName(blank_santiago_lines(spark.read.text(path)))


def read_buenos_aires_files(spark: SparkSession, path: str) -> DataFrame:
    """Buenos Aires JSON Lines landing files, parsed like :func:`parse_buenos_aires_lines`."""
    lines = spark.read.text(path).select(
        _file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_buenos_aires_lines(lines)


def read_lima_files(spark: SparkSession, path: str) -> DataFrame:
    """Lima Parquet landing files with the files' own column types."""
    return spark.read.parquet(path).select(_file_name().alias("file_name"), "*")


def read_inferred(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A feed file or folder read with column types inferred from the data, for a first
    look before any schema is declared (``csv`` with a header, ``json`` lines, ``parquet``)."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True).option("escape", '"')
    return reader.format(fmt).load(path)
