"""Loading the store tables with their declared schemas.

Every table is read with the column names and types below. Loading fails before any report runs
if a table is missing, or if a declared column is absent or has another type. Extra columns are
ignored. Rows and values are handed on exactly as stored: nothing is trimmed, dropped or cast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FOOTERS_PER_TASK = 500

# The declared schema of each store table, in column order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "invoice_line": T.StructType([
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "invoice": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("billing_address", T.StringType()),
        T.StructField("billing_city", T.StringType()),
        T.StructField("billing_state", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_postal_code", T.StringType()),
        T.StructField("total", MONEY),
    ]),
    "store_customer": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("fax", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("support_rep_id", T.LongType()),
    ]),
    "track": T.StructType([
        T.StructField("track_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("media_type_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
        T.StructField("composer", T.StringType()),
        T.StructField("milliseconds", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
    "album": T.StructType([
        T.StructField("album_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
    ]),
    "artist": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "genre": T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "media_type": T.StructType([
        T.StructField("media_type_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "employee": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("reports_to", T.LongType()),
        T.StructField("birth_date", T.TimestampNTZType()),
        T.StructField("hire_date", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


class TableSchemaError(ValueError):
    """A store table is missing, or a declared column is absent or has another type."""


@dataclass(frozen=True)
class SalesTables:
    """The nine store tables as DataFrames, each with exactly its declared columns."""

    invoice_line: DataFrame
    invoice: DataFrame
    store_customer: DataFrame
    track: DataFrame
    album: DataFrame
    artist: DataFrame
    genre: DataFrame
    media_type: DataFrame
    employee: DataFrame
    # Shared intermediate results prepared once for several reports (see plans.views.prepare).
    shared: dict = field(default_factory=dict, compare=False, repr=False)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def replace(self, **tables: DataFrame) -> "SalesTables":
        current = dict(self.items())
        current.update(tables)
        return SalesTables(**current)


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``location``: one ``<name>.<format>`` file or folder."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and keep only declared columns.

    Raises ``TableSchemaError`` naming every missing or mistyped column.
    """
    declared = TABLE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col in declared.fields:
        if col.name not in actual:
            problems.append(f"missing column {col.name}")
        elif actual[col.name] != col.dataType:
            problems.append(
                f"column {col.name} is {actual[col.name].simpleString()}, "
                f"declared {col.dataType.simpleString()}"
            )
    if problems:
        raise TableSchemaError(f"table {name}: " + "; ".join(problems))
    return df.select(*[col.name for col in declared.fields])


# Part files already checked in this process, by path, modification time and length.
_CHECKED: set[tuple[str, int, int]] = set()


def _part_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, modification time and length of the data files at ``path``; none if it is missing."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return sorted(found)


def _stored_schema(file: str) -> str | None:
    """The schema in a Parquet file's footer, as text; None if pyarrow has no access to the file's store."""
    try:
        uri = re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", file))
        filesystem, path = FileSystem.from_uri(uri)
        return parquet.read_schema(path, filesystem=filesystem).to_string(show_schema_metadata=False)
    except (pa.ArrowException, OSError):
        return None


def _check_parts(spark: SparkSession, name: str, path: str, parts: list[str]) -> None:
    """Conform the part files of a table to its declared schema; tasks read their footers."""

    def schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(schema=batch["file"].map(_stored_schema))

    examples = [(parts[0], "")]
    if len(parts) > 1:
        files = spark.createDataFrame([(p,) for p in parts], "file string").repartition(-(-len(parts) // FOOTERS_PER_TASK))
        found = files.mapInPandas(schemas, "file string, schema string")
        # One file of each distinct schema, normally a single one.
        examples = found.groupBy("schema").agg(F.min("file").alias("file")).select("file", "schema").collect()
    for file, schema in examples:
        # Without access through pyarrow, Spark merges the schemas of all part files in tasks of its own.
        conform(spark.read.parquet(file) if schema is not None else spark.read.parquet(path, mergeSchema=True), name)


def _read(spark: SparkSession, location: str, name: str, fmt: str) -> tuple[DataFrame, tuple]:
    """One store table, and which stored version of it was read: its part files."""
    path = table_path(location, name, fmt)
    parts = _part_files(spark, path)
    if not parts:
        raise TableSchemaError(f"table {name}: not found at {path}")
    declared = TABLE_SCHEMAS[name]
    if fmt == "orc":
        return conform(spark.read.orc(path), name), tuple(parts)
    new = [part for part in parts if part not in _CHECKED] if fmt == "parquet" else []
    if new:
        _check_parts(spark, name, path, [part[0] for part in new])
        _CHECKED.update(new)
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    return reader.format(fmt).schema(declared).load(path), tuple(parts)


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one store table and conform it to its declared schema.

    Self-describing formats (Parquet, ORC) are checked against the declared schema, so a mistyped
    column is reported instead of being silently cast, and a column that only some Parquet part files
    lack is reported instead of being read as null. Part files that this process has checked before
    are not read again. Text formats are read with the declared schema.
    """
    return _read(spark, location, name, fmt)[0]


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> SalesTables:
    """Read all nine store tables from ``location``; fail if any is missing or mistyped.

    The tables are resolved concurrently: each read lists its files and reads a footer on the
    driver, and doing the nine one after another dominates the start-up of small reports.
    """
    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        found = dict(zip(TABLE_NAMES, pool.map(lambda n: _read(spark, location, n, fmt), TABLE_NAMES)))
    tables = SalesTables(**{name: table for name, (table, _) in found.items()})
    # Which stored version each table was read from, so facts derived from the data alone (such
    # as its hot join keys) can be reused while the files are unchanged.
    tables.shared["versions"] = {name: version for name, (_, version) in found.items()}
    return tables
