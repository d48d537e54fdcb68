"""ledgerline: a PySpark engine that turns three mismatched retail sales feeds into
comparable tables.

Each landing day, the Santiago (CSV, CLP), Buenos Aires (JSON Lines, ARS) and Lima
(Parquet, PEN) branches send their sales. ledgerline maps them onto one six-string
staging schema (the staging layer, split by day), checks every staged row against a
data contract, sets rejected rows aside with their reasons (dead letters), keeps one
valid row per transaction id, converts local amounts to US dollars and publishes the
curated (gold) layer. Any day can be rerun safely, and the inputs can be profiled.

Everything is expressed with DataFrame operations so that Catalyst plans it and the
work spreads over a cluster; no sales row passes through the Spark driver.
"""

__version__ = "0.1.0"
