"""Archives of scored records: JSON folders partitioned by time, the object
table an archiver leaves in a bucket, and CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream.functions.json import decode_utf8
from moodstream.sources.tables import path_exists

# Timestamps in JSON keep microseconds and a UTC offset, so they read back
# exactly.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIME_PARTS = ["year", "month", "day", "hour"]


def write_partitioned_batch(df: DataFrame, root: str, batch_id: int,
                            parts: list[str], fmt: str = "json", run: str = "batch") -> None:
    """Write one batch as ``root/run=<run>/batch_id=<id>/``, partitioned
    inside by ``parts``.  ``run`` keeps the batches of several jobs apart.

    The batch's folder is replaced as a whole, so writing the same batch id
    again replaces its files instead of adding rows, and other batches stay
    untouched.  Readers see ``batch_id`` and ``parts`` as partition
    columns, and filters on any of them prune folders.
    """
    rows = df
    if parts:
        # One writer per time partition: few, larger files.  The rebalance
        # lets adaptive execution split a hot partition over several tasks.
        rows = rows.hint("rebalance", *parts)
    (rows.write.mode("overwrite")
     .option("timestampFormat", JSON_TIME_FORMAT)
     .partitionBy(*parts)
     .format(fmt).save(f"{root.rstrip('/')}/run={run}/batch_id={batch_id}"))


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType,
                     parts: list[str], fmt: str = "json") -> DataFrame:
    """Read a folder written by :func:`write_partitioned_batch`."""
    full = T.StructType(list(schema.fields)
                        + [T.StructField(p, T.IntegerType()) for p in parts]
                        + [T.StructField("batch_id", T.LongType())])
    return (spark.read.schema(full).option("timestampFormat", JSON_TIME_FORMAT)
            .format(fmt).load(root))


# CSV that reads back exactly.  Null is written as an unquoted empty field
# and the empty string as a quoted one ("").  Spark's reader folds both into
# its null value, so on read a quoted empty field is given a one-character
# stand-in (NUL) that is turned back into the empty string.  Whitespace is
# never trimmed; quotes are doubled; values with newlines are quoted.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_EMPTY_STAND_IN = "\u0000"
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "emptyValue": _EMPTY_STAND_IN}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as one CSV dataset with a header that reads back
    exactly with :func:`read_csv` (a value that is exactly one NUL
    character reads back as the empty string).

    ``single_file`` writes one part file, through one task: only for
    exports small enough for that.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a dataset written by :func:`write_csv` with a declared schema."""
    raw = (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
           .option("mode", "FAILFAST").csv(path))
    cols = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_STAND_IN), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


OBJECT_SCHEMA = "object_key string, body string, size long, last_modified timestamp"


def read_objects(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """The objects of an archive folder (a bucket or a file system path) as
    (object_key, body, size, last_modified), one row per file.

    Files are read whole with Spark's binary file source, so every task
    reads its own files and nothing is listed or fetched one by one on the
    driver.  ``object_key`` is the file's path relative to ``location``.  A
    missing or empty location gives no rows.
    """
    base = location.rstrip("/")
    if not path_exists(spark, base):
        return spark.createDataFrame([], OBJECT_SCHEMA)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(base))
    qualified = files.select(F.col("path")).limit(1).collect()
    if not qualified:
        return spark.createDataFrame([], OBJECT_SCHEMA)
    root = _qualified_root(qualified[0].path, base)
    key = F.substring(F.col("path"), len(root) + 2, 1 << 20)
    objects = files.select(key.alias("object_key"),
                           decode_utf8(F.col("content")).alias("body"),
                           F.col("length").alias("size"),
                           F.col("modificationTime").alias("last_modified"))
    return objects.where(F.col("object_key").startswith(F.lit(prefix)))


def _qualified_root(one_path: str, base: str) -> str:
    """``base`` as Spark qualifies it (scheme and authority included)."""
    tail = base.split("://", 1)[-1].lstrip("/")
    at = one_path.find(tail)
    return one_path[:at + len(tail)] if at >= 0 else base
