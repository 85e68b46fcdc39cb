"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a new
    temporary folder; a cluster must name a folder its executors share."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return a scan of it: later steps read the rows instead of
    computing them again, and a lost executor loses none of them."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(documents: DataFrame, function, fields: str, carry: list[str], text: str = "text",
              **more: str) -> DataFrame:
    """Run ``function`` over Arrow batches of ``document`` (a struct of the columns in
    ``carry``), ``text`` and the columns named in ``more``. It returns ``document`` and
    the columns in ``fields``, whose names can't clash with those in ``carry``."""
    document = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document")
    rows = documents.select(document, F.col(f"`{text}`").cast("string").alias("text"),
                            *(F.col(f"`{c}`").alias(name) for name, c in more.items()))
    schema = StructType([rows.schema["document"], *StructType.fromDDL(fields).fields])
    return rows.mapInArrow(function, schema)
