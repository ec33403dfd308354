from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import EDGE_CASE_DOCS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> DataFrame:
    """Return the edge-case documents as a Parquet-backed DataFrame, with extra columns to test name collisions."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return documents(spark, [])
