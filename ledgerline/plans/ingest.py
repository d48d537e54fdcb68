"""Daily ingest: one landing day's three feeds into that day's staging partition.

The plan is three scans, each followed by a projection onto the six staging strings,
and a union: no shuffle. The staged rows are the whole of the landed lines and rows of
the day, repeats kept; the only checks here are structural. A strict run fails on a
short CSV line, a line that is not one JSON object or a missing key; a lenient run sets
those lines aside in the quarantine layer with their problem and stages the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.clock import ingestion_timestamp, processing_date
from ledgerline.operators.harmonize import harmonize_buenos_aires, harmonize_lima, harmonize_santiago, union_feeds
from ledgerline.plans.tables import ParsedFeeds
from ledgerline.schemas import QUARANTINE_DIR, STAGING_DIR
from ledgerline.sources.feeds import require_well_formed, usable_lines
from ledgerline.sources.layers import replace_partition


def stage_feeds(feeds: ParsedFeeds, ingested_at: Column | None = None, lenient: bool = False, keep=()) -> DataFrame:
    """The staged rows of parsed feeds (six strings, plus ``keep`` columns)."""
    ts = ingested_at if ingested_at is not None else ingestion_timestamp()
    if lenient:
        santiago, buenos_aires = usable_lines(feeds.santiago), usable_lines(feeds.buenos_aires)
    else:
        santiago = require_well_formed(feeds.santiago, "santiago")
        buenos_aires = require_well_formed(feeds.buenos_aires, "buenos_aires")
    return union_feeds(
        harmonize_santiago(santiago, ts, keep),
        harmonize_lima(feeds.lima, ts, keep),
        harmonize_buenos_aires(buenos_aires, ts, keep),
    )


def quarantined_lines(feeds: ParsedFeeds, keep=()) -> DataFrame:
    """Structurally broken lines of the text feeds, raw text unchanged, with their problem."""
    def broken(df: DataFrame, feed: str) -> DataFrame:
        return df.filter(F.col("problem").isNotNull()).select(
            F.lit(feed).alias("feed"), *keep, "file_name", "line_no", "line", "problem"
        )

    return broken(feeds.santiago, "santiago").unionByName(broken(feeds.buenos_aires, "buenos_aires"))


def ingest_to_staging(
    feeds: ParsedFeeds,
    root: str,
    day: str,
    ingested_at: str | None = None,
    lenient: bool = False,
) -> str:
    """Stage one landing day: replace ``root/psa/proc_date=day`` with the day's rows.

    Strict by default: a structurally broken line fails the job. With ``lenient`` the
    broken lines are first written to ``root/quarantine/proc_date=day`` and the rest is
    staged. Returns the staging partition's path.
    """
    day = processing_date(day)
    if lenient:
        replace_partition(quarantined_lines(feeds), root, QUARANTINE_DIR, day)
    staged = stage_feeds(feeds, ingestion_timestamp(ingested_at), lenient=lenient)
    return replace_partition(staged, root, STAGING_DIR, day)
