"""Access to a folder of named Parquet tables and to the landed feeds of one day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.feeds import (
    parse_buenos_aires_lines,
    parse_santiago_lines,
    read_buenos_aires_files,
    read_lima_files,
    read_santiago_files,
)

SANTIAGO_TABLE = "santiago_csv"
BUENOS_AIRES_TABLE = "buenos_aires_jsonl"
LIMA_TABLE = "lima_parquet"
RATES_TABLE = "tipo_cambio"
STAGING_HISTORY_TABLE = "psa_history"
DAILY_RATES_TABLE = "tipo_cambio_diario"
CORRECTIONS_TABLE = "correcciones"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ParsedFeeds:
    """One landing day's three feeds, parsed but not yet checked or harmonized."""

    santiago: DataFrame
    buenos_aires: DataFrame
    lima: DataFrame


class FeedTables:
    """Feeds kept as line tables (``proc_date, file_name, line_no, line``) plus the Lima rows."""

    def __init__(self, santiago: DataFrame, buenos_aires: DataFrame, lima: DataFrame):
        self.santiago = santiago
        self.buenos_aires = buenos_aires
        self.lima = lima

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> FeedTables:
        return cls(
            read_table(spark, folder, SANTIAGO_TABLE),
            read_table(spark, folder, BUENOS_AIRES_TABLE),
            read_table(spark, folder, LIMA_TABLE),
        )

    def days(self) -> list[str]:
        """Distinct landing days of the three feeds, ascending (a small list of labels)."""
        frames = [f.select("proc_date") for f in (self.santiago, self.buenos_aires, self.lima)]
        union = frames[0].union(frames[1]).union(frames[2]).distinct()
        return sorted(r.proc_date for r in union.collect())

    def for_day(self, day: str) -> ParsedFeeds:
        """The day's feeds, parsed. The day filter reaches the Parquet scans."""
        def on_day(df: DataFrame) -> DataFrame:
            return df.filter(F.col("proc_date") == F.lit(day)).drop("proc_date")

        return ParsedFeeds(
            parse_santiago_lines(on_day(self.santiago)),
            parse_buenos_aires_lines(on_day(self.buenos_aires)),
            on_day(self.lima),
        )


class LandingFiles:
    """Feeds landed as files under ``root/proc_date=D/`` (CSV, JSON Lines and Parquet)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def days(self) -> list[str]:
        """Landing days present under the root (``proc_date=YYYY-MM-DD`` folders), ascending.

        Lists folder names through Hadoop's FileSystem API, so it works on any storage
        Spark reads, without opening a file.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/proc_date=*")
        statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
        names = [st.getPath().getName() for st in statuses if st.isDirectory()]
        return sorted(n.split("=", 1)[1] for n in names if n.startswith("proc_date="))

    def for_day(self, day: str) -> ParsedFeeds:
        base = f"{self.root}/proc_date={day}"
        return ParsedFeeds(
            read_santiago_files(self.spark, f"{base}/ventas_santiago*.csv"),
            read_buenos_aires_files(self.spark, f"{base}/ventas_buenos_aires*.json"),
            read_lima_files(self.spark, f"{base}/ventas_lima*.parquet"),
        )
