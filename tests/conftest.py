import os

import pytest

from embank.operators.model import ClassModel
from embank.session import build_session
from tests import awkward, demo
from tests.frames import frame


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        metavar="NAME",
        help="compare the queries on this folder of TEST_DATA_DIR, or on the built-in 'awkward' or 'empty' tables",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir(tmp_path_factory):
    """Return a function that resolves a test dataset name to its directory."""
    builtin_dirs = {
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    return lambda name: builtin_dirs.get(name) or os.path.join(
        os.environ["TEST_DATA_DIR"], name
    )


@pytest.fixture(scope="session")
def schemas(spark):
    """Return the class schemas of the demo model."""
    return ClassModel(
        frame(spark, "model_files", [("demo.ecore", demo.MODEL)])
    ).schemas()
