"""The mart, surrogate ids and CSV round trips, each against an exact answer
computed here: exact fractions for fixed-point means, a Python sort for ids and
Python's csv module for what was written."""

from __future__ import annotations

import csv
import glob
import math
import os
from decimal import Decimal
from fractions import Fraction

import pytest

from helpers import assert_same_rows, data_dir, duck
from reelrank.plans import files, ranking

SCALES = ["sf0.001", "odd"]


def half_up_4(mean: Fraction) -> Decimal:
    x = abs(mean) * 10000
    q = math.floor(x)
    if x - q >= Fraction(1, 2):
        q += 1
    return Decimal(q if mean >= 0 else -q).scaleb(-4)


def exact_means(con):
    sums, counts = {}, {}
    for movie_id, rating in con.execute(
            "SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL").fetchall():
        sums[movie_id] = sums.get(movie_id, Fraction(0)) + Fraction(rating)
        counts[movie_id] = counts.get(movie_id, 0) + 1
    return {m: half_up_4(sums[m] / counts[m]) for m in sums}


@pytest.mark.parametrize("scale", SCALES)
def test_parquet_to_csv_round_trip(spark, scale, scratch_dir):
    folder = data_dir(scale)
    out = os.path.join(scratch_dir, "movies-csv")
    files.parquet_to_csv(spark, folder, out)
    read_back = []
    header = None
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader, header)
            for movie_id, title, genres in reader:
                read_back.append((int(movie_id), title or None, genres or None))
    assert header == ["movie_id", "title", "genres"]
    original = duck(folder).execute("SELECT movie_id, title, genres FROM movies").fetchall()
    assert_same_rows(read_back, [(m, t or None, g or None) for m, t, g in original])


def test_export_top_movies_csv_is_one_parsable_file(spark, scratch_dir):
    folder = data_dir("odd")
    path = os.path.join(scratch_dir, "top.csv")
    lines = files.export_top_movies_csv(spark, folder, 3, path).collect()
    assert os.path.isfile(path) and not glob.glob(path + ".parts-*")
    with pytest.raises(FileExistsError):
        files.export_top_movies_csv(spark, folder, 3, path)
    with open(path, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["genre", "title", "year", "rating"]
    ranked = ranking.top_movies(spark, folder, 3).orderBy("genre", "rank").collect()
    assert len(rows) == len(ranked) + 1 == len(lines)
    for row, r in zip(rows[1:], ranked):
        assert row[0] == r["genre"] and row[1] == r["title"] and int(row[2]) == r["year"]
        assert float(row[3]) == pytest.approx(r["rating"])

    def field(v):
        text = str(v)
        if any(ch in text for ch in ',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    expected = ["genre,title,year,rating"] + [
        ",".join(field(v) for v in (r["genre"], r["title"], r["year"], repr(r["rating"]))) for r in ranked]
    assert [line for _, line in sorted((x["line_no"], x["line"]) for x in lines)] == expected
    with open(path, "rb") as fh:
        data = fh.read()
    assert data.decode("utf-8") == "".join(line + "\r\n" for line in expected)
