"""Run clock and processing-date helpers."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def utc_now_iso() -> str:
    """Current UTC time as ISO-8601 with microseconds, e.g. 2026-06-10T02:00:00.000123+00:00."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def ingestion_timestamp(at: str | None = None) -> Column:
    """The run's ingestion time as a literal, so every row of one run carries one value.

    ``at`` injects a fixed time (tests, replays); by default the driver's UTC clock is
    read once when the plan is built.
    """
    return F.lit(at if at is not None else utc_now_iso())


def batch_ingestion_timestamp() -> Column:
    """Ingestion time of a streaming micro-batch: the batch's timestamp, in UTC."""
    utc = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def calendar_date(text) -> Column:
    """The date in a text's first ten characters, if they form a real one as ``YYYY-MM-DD``."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.try_to_date(day, "yyyy-MM-dd"))


def processing_date(day: str | None = None) -> str:
    """Validate a processing day label (``YYYY-MM-DD``); default is today's UTC date.

    The label selects partition directories to overwrite, so anything but an ISO
    calendar date is refused.
    """
    if day is None:
        return _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    if not _ISO_DAY.match(day):
        raise ValueError(f"processing date must be YYYY-MM-DD, got {day!r}")
    _dt.date.fromisoformat(day)
    return day
