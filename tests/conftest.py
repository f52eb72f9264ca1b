import os
from pathlib import Path

import duckdb
import pytest

from topiclens.session import build_session

CORPUS_TABLES = ["wlp_tokens", "text_lines", "source_lines", "stop_lemmas", "press_lines"]


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "topiclens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


def duck_views(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in CORPUS_TABLES:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
