from __future__ import annotations

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture
def make_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a corpus from the given rows per table and returns its path."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> list[str]:
    return pq.read_table(data_dir / "sf0.001" / "documents.parquet")["text"].to_pylist()
