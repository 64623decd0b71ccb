"""Parse raw lines of delivered CSV files into typed rows, with a quarantine.

The delivered files are kept as one row per text line (file_name, line_no, line).
Each line is classified on its own with built-in expressions, so parsing is a
narrow, fully parallel map over the lines: no grouping by file is needed.

Outcomes of a line:

* ``header`` / ``blank`` - skipped, neither loaded nor rejected,
* ``valid`` - parsed into a typed row,
* a rejection reason - the first check the line fails, for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import csvtext
from reelrank.schemas import MOVIES_CSV_HEADER, RATINGS_CSV_HEADER

MOVIE_REASONS = ["field_count", "bad_movie_id"]
RATING_REASONS = ["field_count", "bad_user_id", "bad_movie_id", "bad_rating", "bad_timestamp"]


def _clean(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", csvtext.strip_line_noise("line", "line_no"))


def _split(lines: DataFrame, n: int) -> DataFrame:
    """Add ``_text`` (line without BOM/CR), ``_ok`` (exactly n well-formed fields) and the
    unquoted fields ``_f1``..``_fn`` (NULL for empty fields or malformed lines).

    The shape is checked with one regular expression; the values come from Spark's
    own CSV parser (``from_csv`` with doubled-quote escaping, no trimming).
    """
    t = F.col("_text")
    schema = ", ".join(f"f{i} STRING" for i in range(1, n + 1))
    df = (_clean(lines)
          .withColumn("_ok", csvtext.has_fields(t, n))
          .withColumn("_s", F.from_csv(t, schema, csvtext.CSV_FIELD_OPTIONS)))
    return df.select("*", *[F.when(F.col("_ok"), F.col(f"_s.f{i}")).alias(f"_f{i}")
                            for i in range(1, n + 1)])


def _fenced(outcome):
    """The outcome behind an optimisation fence.

    Filters on the outcome (valid rows, rejected rows) would otherwise be rewritten
    in terms of the whole classification and evaluate the CSV parse and the line
    pattern several times per line. A projection holding a non-deterministic value
    is a point Catalyst does not push filters across; a task's partition id is
    never negative, so the condition always holds.
    """
    return F.when(F.spark_partition_id() >= 0, outcome)


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``outcome``, plus movie_id, title and genres (meaningful for valid lines).

    A data line is valid when it has exactly three fields and movieId (trimmed of
    spaces) is an optionally signed integer; title and genres are kept as written,
    an empty field giving NULL.
    """
    t = F.col("_text")
    df = _split(lines, 3).withColumn("_id", csvtext.parse_long(F.col("_f1")))
    outcome = (F.when(t == MOVIES_CSV_HEADER, "header")
               .when(t == "", "blank")
               .when(~F.col("_ok"), "field_count")
               .when(F.col("_id").isNull(), "bad_movie_id")
               .otherwise("valid"))
    return df.select("file_name", "line_no", "line", _fenced(outcome).alias("outcome"),
                     F.col("_id").alias("movie_id"), F.col("_f2").alias("title"),
                     F.col("_f3").alias("genres"))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``outcome``, plus the typed rating fields (meaningful for valid lines).

    A data line is valid when it has exactly four fields and each, trimmed of
    spaces, is empty (NULL) or of its type: 64-bit integers for userId, movieId and
    timestamp, plain decimal text for rating. Values are not range-checked.
    """
    t = F.col("_text")
    df = _split(lines, 4).select(
        "*",
        csvtext.parse_long(F.col("_f1")).alias("_user"),
        csvtext.parse_long(F.col("_f2")).alias("_movie"),
        csvtext.parse_decimal_double(F.col("_f3")).alias("_rating"),
        csvtext.parse_long(F.col("_f4")).alias("_ts"))

    def bad(i, parsed):
        return ~csvtext.blank(F.col(f"_f{i}")) & F.col(parsed).isNull()

    outcome = (F.when(t == RATINGS_CSV_HEADER, "header")
               .when(t == "", "blank")
               .when(~F.col("_ok"), "field_count")
               .when(bad(1, "_user"), "bad_user_id")
               .when(bad(2, "_movie"), "bad_movie_id")
               .when(bad(3, "_rating"), "bad_rating")
               .when(bad(4, "_ts"), "bad_timestamp")
               .otherwise("valid"))
    return df.select("file_name", "line_no", "line", _fenced(outcome).alias("outcome"),
                     F.col("_user").alias("user_id"), F.col("_movie").alias("movie_id"),
                     F.col("_rating").alias("rating"), F.col("_ts").alias("rated_at"))


def valid_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    return (classified.where(F.col("outcome") == "valid")
            .select("file_name", "line_no", *columns))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The quarantine: file_name, line_no, the original line and the first failing reason."""
    return (classified.where(~F.col("outcome").isin("valid", "header", "blank"))
            .select("file_name", "line_no", "line", F.col("outcome").alias("reason")))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Valid catalogue lines as file_name, line_no, movie_id, title, genres."""
    return valid_rows(classify_movie_lines(lines), ["movie_id", "title", "genres"])


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid rating lines as file_name, line_no, user_id, movie_id, rating, rated_at."""
    return valid_rows(classify_rating_lines(lines), ["user_id", "movie_id", "rating", "rated_at"])


def delivery_day_start(file_name, prefix: str = "ratings_") -> F.Column:
    """Epoch seconds of 00:00 UTC on the YYYYMMDD delivery date that follows ``prefix``
    in a file name (``ratings_20260201_00000.csv``); NULL when there is none."""
    digits = F.regexp_extract(file_name, "(?:^|/)" + prefix + r"([0-9]{8})", 1)
    day = F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")).cast("date")
    return F.unix_date(day).cast("long") * 86400
