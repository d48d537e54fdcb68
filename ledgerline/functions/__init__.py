"""Column-level functions: every one returns a JVM-side Column expression."""

from ledgerline.functions.amounts import (
    amount_is_numeric,
    convert_usd,
    parse_amount,
    python_float_text,
    round_half_even_3,
)
from ledgerline.functions.clock import ingestion_timestamp, processing_date, utc_now_iso
from ledgerline.functions.text import encode_json, join_reasons, stringify

__all__ = [
    "amount_is_numeric",
    "convert_usd",
    "encode_json",
    "join_reasons",
    "parse_amount",
    "python_float_text",
    "round_half_even_3",
    "ingestion_timestamp",
    "processing_date",
    "utc_now_iso",
    "stringify",
]
