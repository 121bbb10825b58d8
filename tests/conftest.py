import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from salesrank.session import build_session

    scratch = tempfile.mkdtemp(prefix="salesrank-tests-")
    session = build_session(
        "local[4]",
        app_name="salesrank-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{scratch}/checkpoints"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="salesrank-case-")


def log_line(fragment: str, time: str = "03/Mar/2031:00:00:00 +0800", visitor: str = "v1") -> str:
    """An access-log line around a request fragment; addresses and ids are made up for tests."""
    return (
        f'192.0.2.1 - - [{time}] "GET /action?{fragment}erUid={visitor}; HTTP/1.1" 302 160 "-" "agent (a; b)"'
    )


def write_table(spark, rows, schema: str, folder: str, name: str) -> str:
    """Write rows as ``<folder>/<name>.parquet`` (one file), the layout the jobs read."""
    df = spark.createDataFrame(rows, schema)
    path = Path(folder) / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    df.toPandas().to_parquet(path, index=False)
    return str(folder)


def duck(data_dir: str, sql: str):
    """Run reference SQL over the tables of a data folder, registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return con.execute(sql).fetchall()
