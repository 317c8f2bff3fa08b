"""Archives whose small batch folders are merged while they are read.

Writers add batches with :func:`moodstream.sources.archive.write_partitioned_batch`.
:func:`merge_batches` rewrites the hours that new batches touch as few large
files and then adds a manifest: a list of the merged batches, and for every hour
the merge whose files hold it.  The newest manifest counts, and it appears in one
step.  :func:`read_merged` follows it and adds the batches that it does not name,
so at any moment a reader sees every row once.

Nothing is ever removed: earlier readers keep their files.  Batches that a manifest
names, and merges that the newest one does not, can be deleted by the archive's
owner once no reader uses them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.sources.archive import TIME_PARTS

#: Text that one merged file holds at most, about.
FILE_BYTES = 128 << 20

_HOUR = "/".join(f"{part}=*" for part in TIME_PARTS)


class _Folder:
    """Files of an archive, on any file system that Hadoop can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.root = root.rstrip("/")
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.files = self.path("").getFileSystem(self.conf)

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def names(self, pattern: str, levels: int) -> list[str]:
        """Paths below the root, ``levels`` deep, that match a pattern."""
        found = self.files.globStatus(self.path(pattern)) or []
        return sorted("/".join(status.getPath().toUri().getPath().split("/")[-levels:]) for status in found)

    def read(self, name: str) -> str:
        stream = self.files.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> None:
        """Create a file that appears whole or not at all; it must not exist yet."""
        draft = self.path(f"{name}-{uuid.uuid4().hex}.draft")
        stream = self.files.create(draft, False)
        stream.write(text.encode())
        stream.close()
        options = self.jvm.org.apache.hadoop.fs.Options.Rename
        none = self.jvm.java.lang.reflect.Array.newInstance(options.NONE.getClass(), 1)
        none[0] = options.NONE
        self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.conf) \
            .rename(draft, self.path(name), none)


def _manifest(folder: _Folder) -> tuple[int, dict]:
    """Number and content of the newest manifest."""
    numbers = [int(name.removesuffix(".json")) for name in folder.names("_manifests/*.json", 1)]
    if not numbers:
        return 0, {"batches": [], "hours": {}}
    return max(numbers), json.loads(folder.read(f"_manifests/{max(numbers):08d}.json"))


def _read(spark: SparkSession, root: str, columns: str, paths: list[str], base: str = "") -> DataFrame:
    schema = f"{columns}, {', '.join(f'{part} int' for part in TIME_PARTS)}"
    if not paths:
        return spark.createDataFrame([], f"{schema}, file string")
    root = root.rstrip("/")
    rows = (spark.read.schema(schema).option("basePath", f"{root}/{base}")
            .parquet(*[f"{root}/{base}{path}" for path in paths]))
    names = [field.name for field in spark.createDataFrame([], columns).schema]
    return rows.select(*names, *TIME_PARTS, F.col("_metadata.file_path").alias("file"))


def _parts(spark: SparkSession, root: str, columns: str) -> tuple[int, dict, list[str], DataFrame]:
    folder = _Folder(spark, root)
    number, manifest = _manifest(folder)
    # A batch is complete once its marker exists.
    complete = [name.removesuffix("/_SUCCESS") for name in folder.names("run=*/batch_id=*/_SUCCESS", 3)]
    manifest["batches"] = sorted(set(manifest["batches"]) & set(complete))
    new = sorted(set(complete) - set(manifest["batches"]))
    filled = [name for name in new if folder.names(f"{name}/{TIME_PARTS[0]}=*", 1)]
    return number, manifest, new, _read(spark, root, columns, filled)


def read_merged(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """Every row of an archive once: ``columns``, the time parts and ``file``,
    the file that holds the row now.  An archive without batches has no rows."""
    _, manifest, _, loose = _parts(spark, root, columns)
    merged = [f"{merge}/{hour}" for hour, merge in manifest["hours"].items()]
    return _read(spark, root, columns, merged, "_merged/").unionByName(loose)


def next_batch(spark: SparkSession, root: str) -> int:
    """The first batch number that no complete batch of the archive has."""
    done = _Folder(spark, root).names("run=*/batch_id=*/_SUCCESS", 2)
    return max((int(name.split("/")[0].removeprefix("batch_id=")) + 1 for name in done), default=0)


def merge_batches(spark: SparkSession, root: str, columns: str, text: str = "body") -> None:
    """Merge the batches that came since the last merge, hour by hour.

    An hour becomes one file, or several where its ``text`` is longer than
    ``FILE_BYTES``.  A merge that was stopped can be run again.  Of two merges
    at the same time one fails, and the archive stays as the other left it.
    """
    number, manifest, new, loose = _parts(spark, root, columns)
    if not new:
        return
    folder = _Folder(spark, root)
    touched = {hour for batch in new for hour in folder.names(f"{batch}/{_HOUR}", len(TIME_PARTS))}
    before = [f"{manifest['hours'][hour]}/{hour}" for hour in sorted(touched) if hour in manifest["hours"]]
    merge = f"merge={uuid.uuid4().hex}"
    if touched:
        rows = loose.unionByName(_read(spark, root, columns, before, "_merged/")).drop("file")
        same = [F.col(f"rows.{part}").eqNullSafe(F.col(f"sizes.{part}")) for part in TIME_PARTS]
        sizes = rows.groupBy(*TIME_PARTS).agg(
            F.greatest(F.lit(1), F.ceil(F.sum(F.octet_length(text)) / FILE_BYTES)).alias("pieces"))
        (rows.alias("rows").join(sizes.alias("sizes"), same)
         .select("rows.*", F.pmod(F.xxhash64("rows.*"), "pieces").alias("piece"))
         .repartition(*TIME_PARTS, "piece")
         .write.partitionBy(*TIME_PARTS, "piece").parquet(f"{folder.root}/_merged/{merge}"))
    hours = manifest["hours"] | dict.fromkeys(folder.names(f"_merged/{merge}/{_HOUR}", len(TIME_PARTS)), merge)
    folder.write_once(f"_manifests/{number + 1:08d}.json",
                      json.dumps({"batches": manifest["batches"] + new, "hours": hours}))
