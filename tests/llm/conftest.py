import pytest
from llm.corpora import SCHEMA, corpus_rows


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return corpus_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Documents with nulls, ties, repeated rows, long texts and columns named like results."""
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    extra = ("row", "size", "key", "kept", "n", "copies", "start", "shard", "text_hash", "items", "marks", "bands")
    return table.selectExpr("*", *[f"'extra' AS {name}" for name in extra]).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
