"""The regional data contract: which staged rows are valid and why others are not.

Two rules are checked independently on every staged row:

* amount: the text must be a number under the contract's grammar (else
  ``REASON_NOT_NUMERIC``) and greater than zero (else ``REASON_NON_POSITIVE``). NaN and
  +infinity compare false with ``<= 0`` and therefore pass, unless the stricter
  ``reject_non_finite`` rule is asked for;
* city: exactly ``Santiago``, ``Lima`` or ``Buenos Aires``; null fails.

A row with no reason is valid. Reasons are joined with `` o ``, amount first. The city is
never compared with the sending feed: a ``Lima`` sale in the Santiago feed is valid and
priced in the Santiago feed's currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import numeric_trimmed, trim_blanks, value_of_trimmed
from ledgerline.functions.text import join_reasons
from ledgerline.schemas import (
    ALLOWED_CITIES,
    REASON_BAD_CITY,
    REASON_NON_FINITE,
    REASON_NON_POSITIVE,
    REASON_NOT_NUMERIC,
)

AMOUNT_COL = "monto_num"


def amount_reason(numeric: Column, amount: Column, reject_non_finite: bool = False) -> Column:
    """Reason the amount rule gives (from the grammar verdict and the parsed amount), or
    null when the amount passes."""
    reason = F.when(~numeric, F.lit(REASON_NOT_NUMERIC)).when(amount <= F.lit(0.0), F.lit(REASON_NON_POSITIVE))
    if reject_non_finite:
        reason = reason.when(
            F.isnan(amount) | (amount == F.lit(float("inf"))), F.lit(REASON_NON_FINITE)
        )
    return reason


def city_ok(city: Column) -> Column:
    """True when the city is one the contract allows, compared exactly; false for null."""
    return F.coalesce(city.isin(*ALLOWED_CITIES), F.lit(False))


def city_reason(city: Column) -> Column:
    return F.when(~city_ok(city), F.lit(REASON_BAD_CITY))


def annotate_contract(staged: DataFrame, reject_non_finite: bool = False) -> DataFrame:
    """Add the contract's verdict to staged rows.

    Adds ``monto_num`` (the parsed amount, null when not numeric), ``valido`` and
    ``motivo_rechazo`` (null for valid rows). One pass, no shuffle; the amount text is
    trimmed, checked and parsed once per row, each step in its own projection.
    """
    cols = staged.columns
    trimmed = staged.withColumn("_t", trim_blanks(F.col("monto_original")))
    checked = trimmed.withColumn("_numeric", numeric_trimmed(F.col("_t")))
    parsed = checked.withColumn(AMOUNT_COL, F.when(F.col("_numeric"), value_of_trimmed(F.col("_t"))))
    reasons = join_reasons(
        amount_reason(F.col("_numeric"), F.col(AMOUNT_COL), reject_non_finite),
        city_reason(F.col("ciudad")),
    )
    return parsed.select(*cols, AMOUNT_COL, reasons.alias("motivo_rechazo")).withColumn(
        "valido", F.col("motivo_rechazo").isNull()
    )


def validate_contract(staged: DataFrame, reject_non_finite: bool = False) -> DataFrame:
    """Staged rows with their verdict: the input columns plus ``valido`` and ``motivo_rechazo``."""
    cols = staged.columns
    return annotate_contract(staged, reject_non_finite).select(*cols, "valido", "motivo_rechazo")


# Independent DuckDB formulation of the contract over ``psa_history``: the staged columns plus
# ``_amount`` (parsed amount), ``valido`` and ``motivo_rechazo``. An independent
# formulation used to test the DataFrame version.
VALIDATED_STAGING_SQL = r"""
SELECT id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion, ingestado_at, proc_date,
       _amount, _numeric,
       NULLIF(concat_ws(' o ', _r1, _r2), '') AS motivo_rechazo,
       (_r1 IS NULL AND _r2 IS NULL) AS valido
FROM (
  SELECT *,
         CASE WHEN NOT _numeric THEN 'Monto no corresponde a un formato numerico valido (float/int)'
              WHEN _amount <= 0 THEN 'monto menor a cero' END AS _r1,
         CASE WHEN ciudad IS NULL OR ciudad NOT IN ('Santiago', 'Lima', 'Buenos Aires')
              THEN 'Ciudad no autorizada en contrato regional' END AS _r2
  FROM (
    SELECT *, CASE WHEN _numeric THEN TRY_CAST(replace(_t, '_', '') AS DOUBLE) END AS _amount
    FROM (
      SELECT *, coalesce(regexp_full_match(_t,
               '[+-]?(?:(?i:nan|inf|infinity)|(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?)'),
               false) AS _numeric
      FROM (
        SELECT *, regexp_replace(monto_original, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS _t
        FROM psa_history
      )
    )
  )
)
"""
