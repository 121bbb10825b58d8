"""Writers for reports and text outputs.

Reports are small (a top-k), so they are written as one file; key/total outputs are
large and stay one file per partition, each sorted by key.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesrank.session import ensure_absent


TSV_OPTIONS = {
    "sep": "\t", "header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result as Parquet and return it read back.

    The job's plan runs once; later reads (reports, the caller's collect) start from the
    written files, which also cuts lineage so a lost executor does not recompute it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_ranked_report(ranked: DataFrame, path: str, order_by: str, cols: list[str], sep: str = ",") -> None:
    """One text file of ``col<sep>col`` lines in numeric ``order_by`` order, no header.

    ``ranked`` is a top-k result (at most ``k`` rows), so one partition holds it.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    (
        ranked.coalesce(1)
        .sortWithinPartitions(F.col(order_by).cast("bigint"))
        .select(line.alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_key_totals(df: DataFrame, key: str, total: str, path: str) -> None:
    """Text files of ``key<TAB>total`` lines, keys ascending within each file."""
    (
        df.sortWithinPartitions(key)
        .select(F.concat_ws("\t", F.col(key), F.col(total).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_compressed_text(lines: DataFrame, path: str, codec: str = "gzip", column: str = "value") -> None:
    """Write one line per row as compressed text; fail when the destination exists."""
    ensure_absent(lines.sparkSession, path)
    lines.select(column).write.mode("errorifexists").option("compression", codec).text(path)


def write_tsv_with_schema(df: DataFrame, path: str) -> None:
    """Tab-separated rows plus a ``_schema`` side file, so the rows reload typed."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS).csv(f"{path}/data")
    spark = df.sparkSession
    spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.text(f"{path}/_schema")


def read_tsv_with_schema(spark: SparkSession, path: str) -> DataFrame:
    """Reload rows stored by :func:`write_tsv_with_schema` with their types."""
    schema_json = spark.read.text(f"{path}/_schema").first()["value"]
    schema = StructType.fromJson(json.loads(schema_json))
    return spark.read.schema(schema).options(**TSV_OPTIONS).csv(f"{path}/data")


def export_single_tsv(df: DataFrame, path: str, cols: list[str], order: list) -> None:
    """Exactly one headerless tab-separated file in the given order; null as empty."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .select(line.alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
