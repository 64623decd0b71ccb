"""Corrections merged into the stored catalogue, and records parted by more than one character."""

from __future__ import annotations

import os

import pytest

from reelrank import schemas
from reelrank.sources import files

LINES = {"catalog_20260101_1.csv": ["movieId,title,genres", "1,First (2001),Drama", "3,New (2003),Drama"],
         "catalog_20260102_1.csv": ["movieId,title,genres", "2,Second (2002),Comedy", "3,Newer (2003),Drama"]}


def write_tables(spark, folder, *names):
    movies = [(1, "One (2001)", "Drama"), (2, "Two (2002)", "Drama")]
    rows = [(name, i, line) for name in names for i, line in enumerate(LINES[name], 1)]
    spark.createDataFrame(movies, schemas.MOVIES).write.parquet(os.path.join(folder, "movies.parquet"))
    spark.createDataFrame(rows, schemas.RAW_LINES).write.parquet(os.path.join(folder, "movie_lines.parquet"))
    return folder


def test_long_record_separators(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ratings.txt")
    with open(path, "w", encoding="utf-8") as file:
        file.write('user|movie|note~~1|2|"a|b"~~3||"é ""x"""~~')
    got = files.read_csv(spark, path, "user int, movie int, note string", sep="|", line_sep="~~")
    assert [tuple(r) for r in got.collect()] == [(1, 2, "a|b"), (3, None, 'é "x"')]
    bare = files.read_csv(spark, path, "user string, movie string", sep="|", line_sep="~~", header=False)
    assert bare.count() == 3
    with pytest.raises(ValueError, match="UTF-8"):
        files.read_csv(spark, path, "user int", encoding="latin1", line_sep="~~")


def test_only_csv_and_parquet_files_are_read(spark):
    with pytest.raises(ValueError, match="unsupported file extension"):
        files.read_data_file(spark, "movies.json")


def test_numbers_are_inferred_as_double(spark, scratch_dir):
    path = os.path.join(scratch_dir, "numbers.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("a,b,c\n1,1,x\n2,2.5,\n")
    assert [f.dataType.simpleString() for f in files.infer_csv_schema(spark, path)] == ["bigint", "double", "string"]
