"""Corrections that the branches send for staged sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import NONE_TEXT

CORRECTABLE = ("ciudad", "monto_original")


def join_corrections(staged: DataFrame, corrections: DataFrame, how: str = "left") -> DataFrame:
    """Staged rows with the latest correction for their id and day applied, and ``corregida``.

    Ids are compared exactly; rows without an id have no corrections. A corrected text replaces the
    staged one, an empty text included; a null keeps it. With ``how="inner"`` only corrected rows stay.
    """
    latest = F.max(F.struct("enviado_at", *CORRECTABLE)).alias("_sent")
    sent = corrections.where(F.col("id_transaccion") != NONE_TEXT).groupBy("id_transaccion", "proc_date").agg(latest)
    joined = staged.join(sent, ["id_transaccion", "proc_date"], how)
    texts = {c: F.coalesce(F.col("_sent")[c], F.col(c)) for c in CORRECTABLE}
    return joined.withColumns({**texts, "corregida": F.col("_sent").isNotNull()}).select(*staged.columns, "corregida")
