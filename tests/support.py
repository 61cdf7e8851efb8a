"""Test helpers for building input tables and comparing results."""

import io
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from almoner.plain_sql import build_query
from almoner.sources.schemas import SCHEMAS
from almoner.sources.stored import AppendOnlyTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``, padding short rows with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> Path:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def query(sql: str, data_dir: Path, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``. Use ``overrides`` to replace or add tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS | overrides:
            table = (
                overrides[name]
                if name in overrides
                else pq.read_table(data_dir / f"{name}.parquet")
            )
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def run_reference_sql(name: str, data_dir: Path, **overrides: pa.Table) -> pa.Table:
    """Run the library's reference SQL query for ``name``."""
    return query(build_query(name), data_dir, **overrides)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_doubles_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-8,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def collect_sorted_rows(table: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, table.collect()))


def get_query_plan(table: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        table.explain()
    return output.getvalue()


def get_explicit_partition_counts(table: DataFrame) -> list[int]:
    """Return the partition count of each shuffle in the query plan that sets one explicitly."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(table))
    ]


def compute_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def with_ones(terms: np.ndarray | pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(terms)), terms])


def fit_reference_logistic(terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an unpenalised logistic regression with damped Newton steps and return the intercept and coefficients."""
    design = with_ones(terms)
    coefficients = np.zeros(terms.shape[1] + 1)
    for _ in range(60):
        prob = sigmoid(design @ coefficients)
        hessian = design.T @ (design * (prob * (1 - prob))[:, None])
        coefficients += np.linalg.lstsq(hessian, design.T @ (labels - prob))[0] / 2
    return coefficients


def load_training_rows(model_name: str, data_dir: Path) -> pd.DataFrame:
    """Load the design matrix rows eligible for training the 'response' or 'amount' model, sorted by contact ID."""
    rows = (
        run_reference_sql(f"{model_name}_design", data_dir)
        .to_pandas()
        .query("calibration == 1")
        .dropna()
    )
    return (
        rows.query("will_donate in (0, 1)") if model_name == "response" else rows
    ).sort_values("contact_id")


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite ``files`` with zeros so that a job fails if it reads any of them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def stopping_before(table: str, batch: int) -> Iterator[None]:
    """Inject a failure just before batch number ``batch`` is appended to ``table``, and assert that the job raises it."""
    original_append = AppendOnlyTable.append

    def append_or_fail(target: AppendOnlyTable, label: str, rows: DataFrame) -> None:
        if target.path.endswith(f"/{table}") and len(target.labels) == batch:
            raise RuntimeError("stopped by the test")
        original_append(target, label, rows)

    with mock.patch.object(AppendOnlyTable, "append", append_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
