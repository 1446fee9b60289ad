"""Reading the input tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Readers
select the columns a job needs right away so that Parquet column pruning and
filter push-down reach the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The fifteen columns of a raw bank note, in source order, with their types.
NOTE_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Division", T.LongType()),
    T.StructField("AmountFC", T.DoubleType()),
    T.StructField("ImportNote", T.StringType()),
    T.StructField("AccountBankAccount", T.StringType()),
    T.StructField("syscreated", T.StringType()),
    T.StructField("EntryDate", T.StringType()),
    T.StructField("GLAccountID", T.StringType()),
    T.StructField("RGSCode", T.StringType()),
    T.StructField("ExactRGSCode", T.StringType()),
    T.StructField("ExactRGSCode_sysmodified", T.StringType()),
    T.StructField("InTransit", T.BooleanType()),
    T.StructField("HasGLAccountSuggestions", T.BooleanType()),
    T.StructField("HasGLAccountSuggestionsCommunity", T.BooleanType()),
    T.StructField("AllocateMatchInfoJson", T.StringType()),
])

#: File footers read at a time when a folder tree is scanned.
FOOTERS_AT_ONCE = 32

NOTE_COLUMNS = [f.name for f in NOTE_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by name."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Fail when a required column is missing; keep only the required ones, in order."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df.select(*columns)


def conform_notes(df: DataFrame) -> DataFrame:
    """Check raw notes for the fifteen source columns, drop extras and fix the types.

    Timestamp-typed creation or edit times are rendered to the
    ``yyyy-MM-dd HH:mm:ss.SSS`` text the rules compare against.
    """
    from pyspark.sql import functions as F

    df = require_columns(df, NOTE_COLUMNS, "raw notes")
    cols = []
    for field in NOTE_SCHEMA.fields:
        c = F.col(field.name)
        actual = df.schema[field.name].dataType
        if isinstance(field.dataType, T.StringType) and isinstance(
                actual, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
        elif actual != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_notes(spark: SparkSession, root: str, name: str = "bank_notes") -> DataFrame:
    """Read raw bank notes with the fifteen source columns checked and typed."""
    return conform_notes(read_table(spark, root, name))


def _files_two_folders_down(spark: SparkSession, path: str) -> list[str]:
    """Data files exactly two folders below ``path``, on whatever file system it names."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/*/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(file.getPath().toString() for file in found
                  if file.isFile() and not file.getPath().getName().startswith(("_", ".")))


def scan_notes_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw note files that lie exactly two folders below ``path``.

    Spark takes the columns of a folder from one of its files and fills those that
    others lack with nulls. So the footer of every file is read first, many at a
    time: a file that lacks a source column fails the scan, extra columns and
    another order don't matter, and files with other types are converted.
    """
    files = _files_two_folders_down(spark, path)
    if not files:
        raise ValueError(f"no note files two folders below {path}")
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
    alike: dict[str, tuple[T.StructType, list[str]]] = {}
    for file, schema in zip(files, schemas, strict=True):
        if missing := [name for name in NOTE_COLUMNS if name not in schema.names]:
            raise ValueError(f"{file} lacks required columns: {', '.join(missing)}")
        own = T.StructType([schema[name] for name in NOTE_COLUMNS])
        alike.setdefault(own.simpleString(), (own, []))[1].append(file)
    tables = [conform_notes(spark.read.schema(own).parquet(*group)) for own, group in alike.values()]
    return reduce(DataFrame.unionByName, tables)
