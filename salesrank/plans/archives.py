"""Jobs over landed log archives: read, check, land as text, and rank from them.

Landing turns one gzip stream per archive (which no reader can split) into plain
text files that later jobs scan in parallel at any split size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.functions import weblog as W
from salesrank.operators import orders, ranking
from salesrank.session import ensure_absent, fresh_dir
from salesrank.sinks.files import materialize, write_ranked_report
from salesrank.sources.archives import archive_states, content_digest, read_archives, read_broken_archives
from salesrank.sources.tables import log_archives


def scan_tar_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every regular member of each archive readable to its end."""
    return read_archives(log_archives(spark, data_dir)).select("archive_name", "member", "line_no", "value")


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: readable, regular members, lines and an earlier identical archive.

    ``same_as`` names the earliest-landed archive (ties by id) with the same content
    that landed strictly earlier. Content is compared by SHA-256 digest and length,
    grouped per digest, so archives are never compared pairwise.
    """
    archives = log_archives(spark, data_dir)
    digests = content_digest(archives)
    earliest = digests.groupBy("digest", "size").agg(
        F.min(F.struct("landed_at", "archive_id", "archive_name")).alias("_first")
    )
    same = digests.join(earliest, ["digest", "size"]).select(
        "archive_id",
        F.when(
            (F.col("_first.landed_at") < F.col("landed_at")) & (F.col("_first.archive_id") != F.col("archive_id")),
            F.col("_first.archive_name"),
        ).alias("same_as"),
    )
    return archive_states(archives).join(same, "archive_id").select("archive_id", "archive_name", "readable", "members", "lines", "same_as")


def land_archives(archives: DataFrame, dest: str) -> DataFrame:
    """Write lines of readable archives as text under ``dest``; return per-archive status.

    Lines go to ``dest`` (one LF-ended line per row, refused when ``dest`` exists);
    the status of every archive, ``landed`` or ``unreadable``, goes beside it.
    """
    spark = archives.sparkSession
    ensure_absent(spark, dest)
    read_archives(archives).select("value").write.mode("errorifexists").text(dest)
    summary = archive_states(archives).select(
        "archive_name",
        F.when(F.col("readable"), "landed").otherwise("unreadable").alias("status"),
        F.col("lines").cast("bigint").alias("lines"),
    )
    return materialize(summary, f"{dest.rstrip('/')}_status")


def ingest_archive(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Land archived logs as plain text and report each archive's status and lines."""
    dest = dest or fresh_dir(spark, "landed_log")
    return land_archives(log_archives(spark, data_dir), dest)


def ingest_and_rank(spark: SparkSession, data_dir: str, k: int = 20, dest: str | None = None, out: str | None = None) -> DataFrame:
    """Top ``k`` products by revenue over all archived lines; optionally land the text.

    With ``dest`` the archives are landed first and ranked from the splittable text;
    without it the ranking reads the archives directly. Unreadable archives are listed
    in ``out/unreadable`` either way.
    """
    out = out or fresh_dir(spark, "ingest_and_rank")
    archives = log_archives(spark, data_dir)
    if dest:
        status = land_archives(archives, dest)
        lines = spark.read.text(dest)
    else:
        lines = read_archives(archives)
        status = archive_states(archives).where(~F.col("readable")).select("archive_name", F.lit("unreadable").alias("status"))
    status.where(F.col("status") == "unreadable").write.parquet(f"{out}/unreadable")
    # Every archived line counts, so identical archives under two names count twice;
    # there is no (file, offset) key to de-duplicate on.
    lists = lines.where(W.is_order("value")).select(W.param("value", "plist").alias("plist"))
    totals = orders.revenue_by_product(orders.explode_items(lists))
    ranked = materialize(ranking.top_k_labelled(totals, "revenue", "pid", k), f"{out}/result")
    write_ranked_report(ranked, f"{out}/report", "rank", ["rank", "pid"])
    return ranked


def salvage_broken_archives(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines that archives with a broken-off upload still hold, so that their orders aren't lost.

    Complete archives are left to the other jobs, and damaged ones give nothing. The lines
    and a list of the broken-off archives, with the number of lines found in each, are
    written under ``out``.
    """
    lines, _ = read_broken_archives(log_archives(spark, data_dir), out or fresh_dir(spark, "salvaged"))
    return lines.select("archive_name", "member", "line_no", "value")


def scan_delimited_records(spark: SparkSession, data_dir: str, delimiter: str = ";") -> DataFrame:
    """Records of every archived file, split at ``delimiter`` instead of line ends.

    No record runs from one file into the next. Returns ``archive_name, member,
    record_no, value``.
    """
    records = read_archives(log_archives(spark, data_dir), delimiter)
    return records.select("archive_name", "member", F.col("line_no").alias("record_no"), "value")


def read_delimited(spark: SparkSession, paths: str | list[str], delimiter: str) -> DataFrame:
    """Records of plain text files split at ``delimiter`` instead of line ends."""
    return spark.read.option("lineSep", delimiter).text(paths)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of plain or compressed (``.gz``, ``.bz2``) text files, split at LF, CR or CRLF."""
    return spark.read.text(paths)
