"""Parsing of delivered CSV lines against a plain Python parser written here."""

from __future__ import annotations

import re

import pytest

from helpers import assert_same_rows
from reelrank.sources import lines as L

RATING_HEADER = "userId,movieId,rating,timestamp"
MOVIE_HEADER = "movieId,title,genres"
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_fields(text):
    """Fields of one CSV line, or None when quotes are malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def _clean(line_no, line):
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def _int(text):
    t = text.strip(" ")
    if t == "":
        return True, None
    if INT_RE.fullmatch(t) and -2 ** 63 <= int(t) < 2 ** 63:
        return True, int(t)
    return False, None


def _dec(text):
    t = text.strip(" ")
    if t == "":
        return True, None
    if DEC_RE.fullmatch(t):
        return True, float(t)
    return False, None


def expected_ratings(rows):
    valid, rejected = [], []
    for file_name, line_no, line in rows:
        text = _clean(line_no, line)
        if text in (RATING_HEADER, ""):
            continue
        fields = split_fields(text)
        if fields is None or len(fields) != 4:
            rejected.append((file_name, line_no, line, "field_count"))
            continue
        checks = [_int(fields[0]), _int(fields[1]), _dec(fields[2]), _int(fields[3])]
        reasons = ["bad_user_id", "bad_movie_id", "bad_rating", "bad_timestamp"]
        bad = [r for (ok, _), r in zip(checks, reasons) if not ok]
        if bad:
            rejected.append((file_name, line_no, line, bad[0]))
        else:
            valid.append((file_name, line_no, *[v for _, v in checks]))
    return valid, rejected


def expected_movies(rows):
    valid, rejected = [], []
    for file_name, line_no, line in rows:
        text = _clean(line_no, line)
        if text in (MOVIE_HEADER, ""):
            continue
        fields = split_fields(text)
        if fields is None or len(fields) != 3:
            rejected.append((file_name, line_no, line, "field_count"))
            continue
        ok, movie_id = _int(fields[0])
        if not ok or movie_id is None:
            rejected.append((file_name, line_no, line, "bad_movie_id"))
            continue
        valid.append((file_name, line_no, movie_id, fields[1] or None, fields[2] or None))
    return valid, rejected


# Made-up delivery lines: a byte-order mark, carriage returns, headers, blanks,
# quoted fields with commas and doubled quotes, and one line per failure kind.
F1 = "ratings_20240101_a.csv"
RATING_LINES = [
    (F1, 1, "﻿" + RATING_HEADER + "\r"),
    (F1, 2, "1,10,4.0,1700000000\r"),
    (F1, 3, ""),
    (F1, 4, '"2","11",".5","1700000001"'),
    (F1, 5, '3,12,"4,5",1700000002'),
    (F1, 6, "3,12,4.5"),
    (F1, 7, "x,12,4.5,1"),
    (F1, 8, "3,y,4.5,1"),
    (F1, 9, "3,12,4.5,1.5"),
    (F1, 10, " 4 , 13 , 3 , 1700000003000 "),
    (F1, 11, "-1,0,-0.5,-5"),
    (F1, 12, ",,,"),
    (F1, 13, '5,14,"unterminated,1'),
    (F1, 14, "5,14,3.0,99999999999999999999"),
    (F1, 15, 'a"b,1,2,3'),
    (F1, 16, "6,15,4.,1"),
    (F1, 17, "1,10,4.0,1700000000"),
    (F1, 18, "7,16,,"),
    ("ratings_20240102_b.csv", 1, RATING_HEADER),
    ("ratings_20240102_b.csv", 2, "﻿8,17,2.5,1"),
]

MOVIE_LINES = [
    ("movies_20240101_a.csv", 1, "﻿" + MOVIE_HEADER),
    ("movies_20240101_a.csv", 2, '1,"Heat, The (1995)",Action|Crime\r'),
    ("movies_20240101_a.csv", 3, '2,"Say ""Hi"" (2001)",'),
    ("movies_20240101_a.csv", 4, "x,Title (1999),Drama"),
    ("movies_20240101_a.csv", 5, "3,No genres (2000)"),
    ("movies_20240101_a.csv", 6, ",Blank id (2000),Drama"),
    ("movies_20240101_a.csv", 7, "  4 ,  Padded (1990)  ,Comedy "),
]


def test_built_rating_lines(spark):
    lines = spark.createDataFrame(RATING_LINES, "file_name string, line_no bigint, line string")
    valid, rejected = expected_ratings(RATING_LINES)
    classified = L.classify_rating_lines(lines)
    assert_same_rows(L.valid_rows(classified, ["user_id", "movie_id", "rating", "rated_at"]).collect(), valid)
    assert_same_rows(L.rejected_rows(classified).collect(), rejected)


def test_built_movie_lines(spark):
    lines = spark.createDataFrame(MOVIE_LINES, "file_name string, line_no bigint, line string")
    valid, rejected = expected_movies(MOVIE_LINES)
    classified = L.classify_movie_lines(lines)
    assert_same_rows(L.valid_rows(classified, ["movie_id", "title", "genres"]).collect(), valid)
    assert_same_rows(L.rejected_rows(classified).collect(), rejected)
