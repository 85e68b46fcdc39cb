"""Exact duplicates by a content sort, with built-in Spark functions only.

Texts are equal when they are identical without white space. Splitters sampled from the
texts cut them into ranges, an external sort of each range places equal texts side by
side, and neighbours are compared in full. The sort key starts with a short prefix and a
hash, so that the splitters stay small whatever the texts hold and most comparisons end
early.

Texts that make up more than a thousandth of all rows are spread over many ranges. Each
range finds its own best copy of them, and a second, small content sort compares those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import store

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Leading characters that the splitters compare.
_PREFIX = 16
# A text is frequent when it makes up more than one in this many rows: there are fewer
# frequent texts than this, whatever the size of the table.
_FREQUENT = 1000
# Ranges that the copies of a frequent text are spread over.
_SPREAD = 128


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _sorted_copies(rows: DataFrame, *more: str) -> DataFrame:
    """``rows`` sorted by content, with the best copy of each text (``best``), the number
    of its copies (``copies``) and whether the row is that copy (``leads``).

    The ranges are cut by columns that equal texts share, so the comparison of
    neighbours needs no further shuffle.
    """
    cut = ["prefix", "digest", *more]
    best_first = [F.col("length").desc(), F.col("id").asc_nulls_last(), F.col("row")]
    equal = Window.partitionBy(*cut, "content").orderBy(*best_first)
    everyone = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.repartitionByRange(*cut).select(
        "*", F.first(F.struct("length", "id", "row")).over(everyone).alias("best"),
        F.sum("many").over(everyone).alias("copies"), (F.row_number().over(equal) == 1).alias("leads"),
    )


def mark_exact_copies(documents: DataFrame, carry: list[str] | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Groups of equal texts: ``document`` (a struct of the columns in ``carry``, the id
    alone by default), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared without ASCII white space; a null is an empty text. Of equal
    texts, the row with the most characters stays, then the one with the smallest id
    (a null id comes last, and of repeated rows just one stays). ``keep_id`` is its id,
    ``text_sha256`` the digest of the text without white space. No documents give no
    rows.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in carry or [id_col]]).alias("document")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = store(
        documents.select(document, F.col(f"`{id_col}`").alias("id"), F.length(text).alias("length"),
                         without_white_space(text).alias("content"))
        .select("*", F.xxhash64("content").alias("digest"), F.substring("content", 1, _PREFIX).alias("prefix"),
                F.monotonically_increasing_id().alias("row"), F.lit(1).cast("long").alias("many"))
    )
    counts = rows.groupBy("digest").count()
    frequent = store(counts.where(F.col("count") * _FREQUENT > counts.agg(F.sum("count")).scalar()).select("digest"))
    spread = F.when(F.col("often"), F.pmod(F.hash("row"), F.lit(_SPREAD))).otherwise(0)
    dealt = rows.join(F.broadcast(frequent.withColumn("often", F.lit(True))), "digest", "left").withColumn("spread", spread)
    copies = _sorted_copies(dealt, "spread")
    found = store(copies.select(
        "document", "row", "often", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"), "best", "copies",
        # The text goes on only where ranges have to be compared with each other.
        F.when(F.col("often") & F.col("leads"), F.struct("length", "id", "prefix", "digest", "content")).alias("leader"),
    ))
    leaders = found.where("leader is not null").select("leader.*", "row", "text_sha256", F.col("copies").alias("many"))
    merged = _sorted_copies(leaders).where("leads").select(
        "text_sha256", F.col("best").alias("best_of_all"), F.col("copies").alias("all_copies"))
    best, size = F.coalesce("best_of_all", "best"), F.coalesce("all_copies", "copies")
    return found.join(F.broadcast(merged), "text_sha256", "left").select(
        "document", best["id"].alias("keep_id"), size.alias("group_size"), (best["row"] == F.col("row")).alias("kept"),
        "text_sha256",
    )
