"""Ingestion of order CSV files as they land in a folder.

Each landed file is one delivery. The file stream reads every new file whole (one
record per file, read by the executor that picks the file up) and splits it into
numbered lines, which gives the landing-line shape ``(file_name, file_modified,
line_no, line)``; from there :class:`ledgerloom.streaming.landing_stream.OrderIncrements`
applies the same statuses, parsing, cleaning and month refresh as for landing lines
held in a table. A file is the unit of delivery and of header checking, so it is not
split across tasks; files are as large as a day's extract of one feed.

With ``archive_dir``, files of completed micro-batches are moved there by the file
source (``cleanSource=archive``); the stream checkpoint, not an empty folder, is what
guarantees that no file is taken twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.rules import OrderRules
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.landing_stream import OrderIncrements, run_until_caught_up


def watch_csv_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    archive_dir: str | None = None) -> DataFrame:
    """A stream of landed CSV files under ``path`` (searched recursively) as numbered
    text lines with the file's name and modification time."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    files = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        "value",
    )
    lines = files.select("file_name", "file_modified", F.posexplode(F.split("value", r"\r?\n")).alias("_pos", "line"))
    return lines.select("file_name", "file_modified", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def ingest_csv_files(spark: SparkSession, path: str, wh: Warehouse, lookup: DataFrame,
                     max_files_per_trigger: int | None = None,
                     archive_dir: str | None = None, rules: OrderRules = OrderRules()) -> None:
    """Consume the order CSV files landed under ``path`` since the last run: each
    file name once, drifted headers refused, malformed lines diverted, valid lines
    appended to silver and their months recomputed in the child fact."""
    handler = OrderIncrements(wh, lookup, rules)
    run_until_caught_up(watch_csv_files(spark, path, max_files_per_trigger, archive_dir), handler,
                        wh.path("state", "csv_landing_checkpoint"))
