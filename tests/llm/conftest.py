"""Shared corpus fixtures."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from almoner.runtime.staging import staged
from tests.llm.corpora import make_corpus, make_edge_case_rows

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document row position n_lines kept_runs host score label quality node content kept spans held_out "
    "length piece ids tree word count _salt slot rank size term phrase leaf root n run block shard"
).split()


@pytest.fixture(scope="session")
def ordinary(spark, small) -> DataFrame:
    """Load 1,000 synthetic prose documents, including duplicates and low-quality text."""
    return spark.read.parquet(f"{small}/documents.parquet")


@pytest.fixture(scope="session")
def labels(spark, small) -> DataFrame:
    return spark.read.parquet(f"{small}/labels.parquet")


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    """Build the edge-case corpus, with extra columns that collide with the operators' internal names."""
    return staged(
        make_corpus(spark, make_edge_case_rows()).withColumns(
            {name: lit(name) for name in CLASHING_NAMES}
        )
    )


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return make_corpus(spark, [])


@pytest.fixture(params=["ordinary", "odd", "empty"])
def documents(request) -> DataFrame:
    """Parametrize a test over the standard, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
