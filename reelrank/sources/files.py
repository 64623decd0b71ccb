"""Flat-file sources and sinks: CSV <-> Parquet conversion, schema inspection,
CSV dialects and the single-file result export.

All reads and writes are Spark's own data sources, so conversion runs as one
parallel scan and write per file split; nothing passes through the driver.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.csvtext import CSV_FIELD_OPTIONS, quote_field
from reelrank.sources.storage import move_only_file, path_exists

# Reader and writer options that keep CSV values intact: double quotes, a doubled
# quote inside quotes, no trimming, NULL as an empty field.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

FORMATS = {".csv": "csv", ".parquet": "parquet"}


def file_format(path: str) -> str:
    """'csv' or 'parquet' from the path's extension (any case); other extensions are refused."""
    base = path.rstrip("/")
    ext = posixpath.splitext(base)[1].lower()
    if ext not in FORMATS:
        raise ValueError(f"unsupported file extension {ext or '(none)'!r} in {path!r}; "
                         f"expected one of {sorted(FORMATS)}")
    return FORMATS[ext]


def _simple_type(dt: T.DataType) -> T.DataType:
    """Map an inferred CSV type to BIGINT, DOUBLE or STRING."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return T.DoubleType()
    return T.StringType()


def infer_csv_schema(spark: SparkSession, path: str, options: dict | None = None) -> T.StructType:
    """Column names from the header; BIGINT when every non-empty value is an integer,
    DOUBLE when every one is a number, STRING otherwise."""
    opts = {**CSV_READ_OPTIONS, **(options or {}), "inferSchema": "true",
            "preferDate": "false", "prefersDecimal": "false"}
    inferred = spark.read.options(**opts).csv(path).schema
    return T.StructType([T.StructField(f.name, _simple_type(f.dataType), True) for f in inferred])


def read_data_file(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   options: dict | None = None) -> DataFrame:
    """Read a CSV (inferred or given schema) or Parquet file, chosen by extension."""
    fmt = file_format(path)
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    schema = schema or infer_csv_schema(spark, path, options)
    return spark.read.options(**{**CSV_READ_OPTIONS, **(options or {})}).schema(schema).csv(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, options: dict | None = None) -> DataFrame:
    """Convert a CSV file to Parquet with inferred column types, keeping every row."""
    df = read_data_file(spark, src, options=options)
    df.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def check_csv_types(df: DataFrame) -> None:
    """Fail early, naming the column, when a column has a type CSV cannot hold."""
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType,
                                       T.VariantType)):
            raise TypeError(f"column {field.name!r} has type {field.dataType.simpleString()}, "
                            "which CSV cannot hold")


def parquet_to_csv(spark: SparkSession, src: str, dst: str, options: dict | None = None) -> None:
    """Write a Parquet table as CSV (header, UTF-8, comma, doubled quotes, spaces kept)."""
    df = spark.read.parquet(src)
    check_csv_types(df)
    df.write.mode("errorifexists").options(**{**CSV_WRITE_OPTIONS, **(options or {})}).csv(dst)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
             encoding: str = "UTF-8", line_sep: str | None = None, header: bool = True,
             options: dict | None = None) -> DataFrame:
    """Read a delimited file in a chosen dialect with a declared schema (bound by position).

    CR LF, LF and CR line ends are all recognised by default; ``line_sep`` sets another record
    separator of any length. Spark's CSV source takes only a single character there, so longer
    separators are read as UTF-8 text and parsed record by record; records equal to the first
    one are then headers, and no field may hold the separator. Empty fields read as NULL.
    """
    if line_sep and len(line_sep) > 1 and line_sep != "\r\n":
        return _read_separated_records(spark, path, schema, sep, encoding, line_sep, header, options)
    opts = {**CSV_READ_OPTIONS, "header": str(header).lower(), "sep": sep, "encoding": encoding,
            **(options or {})}
    if line_sep is not None and len(line_sep) == 1:
        opts["lineSep"] = line_sep
    return spark.read.options(**opts).schema(schema).csv(path)


def _read_separated_records(spark: SparkSession, path: str, schema: T.StructType | str, sep: str, encoding: str,
                            line_sep: str, header: bool, options: dict | None) -> DataFrame:
    if encoding.upper().replace("-", "") != "UTF8":
        raise ValueError(f"records parted by {line_sep!r} can only be read as UTF-8, not {encoding}")
    records = spark.read.option("lineSep", line_sep).text(path).where("trim(BOTH '\r\n ' FROM value) <> ''")
    first = records.first() if header else None
    if first is not None:
        records = records.where(F.col("value") != first["value"])
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    parsed = F.from_csv("value", ddl, {**CSV_FIELD_OPTIONS, "sep": sep, **(options or {})})
    return records.select(parsed.alias("row")).select("row.*")


def _required_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that a Parquet file, or the first file of a folder, stores as never NULL.

    Spark's reader calls every column nullable, so the footer is asked itself.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(conf)
    if fs.getFileStatus(place).isDirectory():
        parts = sorted(s.getPath().toString() for s in fs.listStatus(place)
                       if s.isFile() and not s.getPath().getName().startswith(("_", ".")))
        if not parts:
            return set()
        place = jvm.org.apache.hadoop.fs.Path(parts[0])
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(place, conf))
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().toString() == "REQUIRED"}
    finally:
        reader.close()


def file_columns(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The stored schema of each file, without reading rows: table, position, name, type, nullable.

    Only the file footers (Parquet) or the header and inferred types (CSV) are read.
    """
    rows = []
    for path in paths:
        df = read_data_file(spark, path)
        required = _required_columns(spark, path) if file_format(path) == "parquet" else set()
        table = posixpath.splitext(posixpath.basename(path.rstrip("/")))[0]
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((table, i, field.name, field.dataType.simpleString().lower(),
                         field.name not in required))
    return spark.createDataFrame(
        rows, "table string, position int, name string, type string, nullable boolean")


def csv_lines(df: DataFrame, columns: list[str], order: list, header: list[str] | None = None) -> DataFrame:
    """The CSV text of ``df[columns]`` as (line_no, line): a header line, then one line per
    row in ``order``. Fields holding a comma, quote or line break are quoted with doubled
    quotes; NULL is an empty field. Numbering uses the distributed ranking, not a window
    over one partition."""
    from reelrank.operators.ranking import rank_within

    header = header or columns
    text = F.concat_ws(",", *[quote_field(F.col(c)) for c in columns])
    numbered = rank_within(df.withColumn("_line", text), [], order, None,
                           rank_col="_n", rank_type="long")
    head = df.sparkSession.createDataFrame([(1, ",".join(header))], "line_no long, line string")
    return head.unionByName(numbered.select((F.col("_n") + 1).alias("line_no"),
                                            F.col("_line").alias("line")))


def write_single_text(lines: DataFrame, path: str, line_sep: str = "\r\n") -> None:
    """Write (line_no, line) rows as the UTF-8 text file ``path`` in line_no order.

    One task writes the lines into a folder beside ``path``; its file is then moved to the
    name. An existing ``path`` is an error.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    folder = f"{path}.parts-{uuid.uuid4().hex}"
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("error").option("lineSep", line_sep).text(folder))
    move_only_file(spark, folder, path)
