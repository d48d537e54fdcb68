"""Schemas, column names and fixed texts of the sales layers.

The Spanish column names and rejection texts are the published output contract of the
staging, gold and dead-letter layers, so they are kept exactly as downstream readers
expect them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Staging layer: six strings, so that bad amounts survive staging untouched.
STAGING_COLUMNS = (
    "id_transaccion",
    "ciudad",
    "monto_original",
    "moneda_origen",
    "fecha_transaccion",
    "ingestado_at",
)
STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])
STAGING_SCHEMA_WITH_DAY = T.StructType(
    STAGING_SCHEMA.fields + [T.StructField("proc_date", T.StringType(), True)]
)

# Gold layer: one curated sale per transaction id and day, priced in US dollars.
GOLD_COLUMNS = ("id_transaccion", "ciudad", "monto_usd", "fecha_compras")
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("id_transaccion", T.StringType(), True),
        T.StructField("ciudad", T.StringType(), True),
        T.StructField("monto_usd", T.DoubleType(), True),
        T.StructField("fecha_compras", T.StringType(), True),
    ]
)
GOLD_SCHEMA_WITH_DAY = T.StructType(
    GOLD_SCHEMA.fields + [T.StructField("proc_date", T.StringType(), True)]
)

# Dead letters: the untouched staged row plus the joined rejection reasons.
DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("raw_record", STAGING_SCHEMA, True),
        T.StructField("motivo_rechazo", T.StringType(), True),
    ]
)

# Quarantined feed lines: structurally broken lines set aside by a lenient ingest.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("problem", T.StringType(), True),
    ]
)

# Raw feed tables as landed: one row per text line (CSV, JSON Lines) or per Parquet row.
LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("proc_date", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
LIMA_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("proc_date", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("local_value", T.DoubleType(), True),
        T.StructField("sales_date", T.StringType(), True),
    ]
)

# Declared schemas of the three feeds (field names as each branch sends them).
SANTIAGO_FIELDS = ("id_transaccion", "ciudad", "monto", "fecha")
BUENOS_AIRES_KEYS = ("tx_id", "sucursal", "total", "timestamp")
LIMA_FIELDS = ("transaction_id", "city", "local_value", "sales_date")

# Rejection reasons of the data contract, exactly as the dead letters carry them.
REASON_NOT_NUMERIC = "Monto no corresponde a un formato numerico valido (float/int)"
REASON_NON_POSITIVE = "monto menor a cero"
REASON_BAD_CITY = "Ciudad no autorizada en contrato regional"
REASON_NON_FINITE = "Monto no finito (NaN o infinito)"
REASON_SEPARATOR = " o "

# Cities the regional contract accepts, compared exactly (case and blanks count).
ALLOWED_CITIES = ("Santiago", "Lima", "Buenos Aires")

# Currency of each feed and the home city of each currency.
FEED_CURRENCY = {"santiago": "CLP", "buenos_aires": "ARS", "lima": "PEN"}
HOME_CITY = {"CLP": "Santiago", "PEN": "Lima", "ARS": "Buenos Aires"}

# Problem labels of quarantined lines.
PROBLEM_TOO_FEW_FIELDS = "too_few_fields"
PROBLEM_NOT_JSON_OBJECT = "not_json_object"
PROBLEM_MISSING_KEY = "missing_key"

# Layer folder names under a data root.
STAGING_DIR = "psa"
GOLD_DIR = "gold"
ERRORS_DIR = "errors"
QUARANTINE_DIR = "quarantine"
RUNS_DIR = "_runs"
