import os

import pyarrow.parquet as pq
import pytest

from embank.llm.tokenizing import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def given(data_dir):
    """Return a function that reads a test table by name as a list of dictionaries."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
