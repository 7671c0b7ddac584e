"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextpick.operators.clickstream import DIMENSIONS
from nextpick.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 1)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_input_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def make_hit(number, hit_time, content_id=None, kind="PAGE", extra=(), **tags) -> tuple:
    """Build a hit with the named dimensions, followed by the ``(index, value)`` pairs in ``extra``."""
    named_dimensions = {"content_id": content_id, **tags}
    dimensions = [
        (DIMENSIONS[name], value)
        for name, value in named_dimensions.items()
        if value is not None
    ]
    return number, kind, hit_time, "/", [*dimensions, *extra]


def make_session(visit_id, visitor_id, hits, exported_day=0, start_hour=0) -> tuple:
    return (
        visit_id,
        visitor_id,
        START_TIME + timedelta(hours=start_hour),
        START_TIME + timedelta(days=exported_day),
        "phone",
        hits,
    )


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and return the uncompressed bytes shuffled for its checkpoints and its result."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        (result_df := job()).collect()

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    executed_dfs = [
        result_df,
        *(call.args[0] for call in checkpoint_spy.call_args_list),
    ]
    return sum(
        sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
        for df in executed_dfs
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [
        (field.name, field.type)
        for field in actual.schema
        if not pa.types.is_list(field.type)
    ] == [
        (field.name, field.type)
        for field in expected.schema
        if not pa.types.is_list(field.type)
    ]
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )

    approx_columns = [
        field.name
        for field in actual.schema
        if field.type == pa.float64() or pa.types.is_list(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in approx_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(approx_columns).to_pylist()
        == expected.drop_columns(approx_columns).to_pylist()
    )
    for name in approx_columns:
        columns = [actual[name], expected[name]]
        if pa.types.is_list(actual[name].type):
            assert (
                pc.list_value_length(columns[0]).to_pylist()
                == pc.list_value_length(columns[1]).to_pylist()
            )
            columns = [pc.list_flatten(column) for column in columns]
        assert columns[0].is_null().to_pylist() == columns[1].is_null().to_pylist()
        np.testing.assert_allclose(
            *map(np.asarray, columns), rtol=1e-9, atol=1e-12, err_msg=name
        )
