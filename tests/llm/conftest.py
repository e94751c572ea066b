from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, [], DOCUMENT_SCHEMA)
