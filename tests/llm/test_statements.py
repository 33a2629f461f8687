"""Tests that corpus jobs with a SQL equivalent match their reference queries in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.llm import jobs, statements
from tests.support import assert_same_table


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (jobs.exact_copy_groups, "documents", statements.EXACT_COPY_GROUPS_SQL),
        (jobs.repeated_passages, "documents", statements.REPEATED_PASSAGES_SQL),
        (jobs.archived_pages, "pages", statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact copies", "repeated passages", "archived pages"],
)
def test_job_matches_reference_sql(spark, small_dir, tmp_path, job, name, sql):
    source_table = pq.read_table(f"{small_dir}/{name}.parquet")
    rows = source_table.to_pylist()
    id_column = source_table.column_names[0]
    duplicates = [row | {id_column: 5000 - i * 1000} for i, row in enumerate(rows[:9])]
    rows_with_nulls = [
        row | {column: None}
        for row in rows[5:15]
        for column in source_table.column_names
    ]
    input_table = pa.Table.from_pylist(
        rows + rows[:3] + duplicates + rows_with_nulls, source_table.schema
    )
    pq.write_table(input_table, tmp_path / f"{name}.parquet")
    with duckdb.connect() as connection:
        connection.register(name, input_table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(job(spark, str(tmp_path)).toArrow(), expected)
