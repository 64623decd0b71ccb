"""The current state after deliveries (corrected catalogue, appended ratings, the
ranking over both), the landing of the catalogue, previews and stored schemas,
checked against plain Python and DuckDB over the same rows."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, data_dir, duck
from reelrank.plans import files, ranking

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_preview_rows_are_distinct_catalogue_rows(spark, scale):
    folder = data_dir(scale)
    rows = ranking.preview_rows(spark, folder).collect()
    catalogue = duck(folder).execute("SELECT movie_id, title, genres FROM movies").fetchall()
    assert len(rows) == min(10, len(catalogue))
    assert len({tuple(r) for r in rows}) == len(rows)
    assert {tuple(r) for r in rows} <= set(catalogue)


TYPE_NAMES = {"int64": "bigint", "double": "double", "string": "string", "large_string": "string",
              "int32": "int", "bool": "boolean"}


def test_file_schema_reads_the_footers(spark):
    folder = data_dir("sf0.001")
    expected = []
    for table in files.TABLES:
        schema = pq.read_schema(os.path.join(folder, f"{table}.parquet"))
        for i, field in enumerate(schema, start=1):
            expected.append((table, i, field.name, TYPE_NAMES[str(field.type)], field.nullable))
    assert_same_rows(files.file_schema(spark, folder).collect(), expected)
