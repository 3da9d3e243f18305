"""Shared Spark session and table fixtures.

``TEST_DATA_DIR`` must point to the directory with the generated sf0.001, sf0.01 and sf0.1 datasets.
"""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import tests
from rowferry.session import build_session
from tests.awkward_tables import TABLE_NAMES, generate_edge_case_rows
from tests.support import SESSION_SETTINGS

cloudpickle.register_pickle_by_value(tests)

SETTINGS_TABLES = ["display_header", "import_rule", "import_field"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strict_spark(spark):
    """Return a session that plans small tables like large ones.

    Auto-broadcast and partition coalescing are disabled, and the time zone has a half-hour offset.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def schemas(data_root) -> dict[str, pa.Schema]:
    names = [*TABLE_NAMES, *SETTINGS_TABLES]
    return {
        name: pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        for name in names
    }


@pytest.fixture(scope="session")
def make_tables(tmp_path_factory, data_root, schemas):
    """Return a factory that writes lists of dicts to a directory of Parquet tables.

    Omitted fields are null. Omitted tables are empty, except for the target's settings tables.
    """
    settings = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in SETTINGS_TABLES
    }

    def write_tables(**rows_by_table: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, schema in schemas.items():
            table = pa.Table.from_pylist(
                {**settings, **rows_by_table}.get(name, []), schema
            )
            pq.write_table(table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="session")
def awkward_dir(make_tables, schemas) -> str:
    return make_tables(**generate_edge_case_rows(schemas))


@pytest.fixture(scope="session")
def empty_dir(make_tables) -> str:
    return make_tables()


@pytest.fixture
def out(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "out")
