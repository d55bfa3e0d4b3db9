"""Where jobs keep their outputs, and tables that commit atomically.

Jobs write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
and the driver can reach. When it is unset, a local-mode session gets a fresh
temporary folder, as tests do; a cluster session fails instead, since a
machine-local folder would lose data when an executor goes away.

Plain Parquet has no transactions, so two small patterns give atomic,
restartable writes without deleting anything:

* :class:`RunLog` appends each run to its own partition and then writes a
  commit row. Readers see only committed runs, so a run that died half-way is
  invisible and is simply redone.
* :class:`VersionedTable` writes every new state of a table to a new folder
  and commits the version number afterwards; readers take the latest
  committed version. :class:`BucketedTable` does so for each part of a table.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a temporary one only in local mode.

    ``spark.checkpoint.dir`` is fixed when the session starts, so a folder set
    here goes to the SparkContext, whose checkpoint folder is then used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablequality-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over the tables in ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tablequality/{job}/{digest}"


def new_run_id() -> str:
    """A unique run id that sorts by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``, or an empty frame when nothing is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_COMMITS = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write an intermediate result once to the shared folder and read it back.

    Every later use reads the written files instead of re-running the plan over
    its source table, and a lost executor costs nothing that was written. One
    write job, unlike an eager ``checkpoint()``, which runs the plan twice.
    """
    path = f"{shared_root(df.sparkSession)}/tablequality/intermediate/{name}/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RunLog:
    """An append-only table whose runs become visible only once committed.

    Data lives in ``<path>/data/run=<id>``, commit rows in ``<path>/commits``.
    ``label`` lets a caller mark what a run covers (a stream epoch, say); the
    first committed run of a label wins, so replaying it adds nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/commits", _COMMITS)

    def committed_labels(self) -> DataFrame:
        return self.commits().select("label").distinct()

    def read(self) -> DataFrame:
        """Rows of committed runs, one run per label, with their ``run`` column."""
        with_run = T.StructType(list(self.schema.fields) + [T.StructField("run", T.StringType())])
        data = read_or_empty(self.spark, f"{self.path}/data", with_run)
        winners = self.commits().groupBy("label").agg(F.min("run").alias("run"))
        return data.join(winners.select("run"), "run", "left_semi")

    def read_run(self, run: str) -> DataFrame:
        """Rows of one run just appended, read from its own folder without listing the others."""
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/data/run={run}")
        return rows.withColumn("run", F.lit(run))

    def append(self, df: DataFrame, label: str | None = None) -> str | None:
        """Write ``df`` as a new run and commit it; returns the run id.

        With a ``label`` that is already committed, nothing is written.
        """
        if label is not None and self.commits().where(F.col("label") == label).limit(1).count() > 0:
            return None
        run = new_run_id()
        df.select(*[F.col(f"`{f.name}`") for f in self.schema.fields]).withColumn("run", F.lit(run)).write.mode(
            "append"
        ).partitionBy("run").parquet(f"{self.path}/data")
        commit = self.spark.createDataFrame(
            [(run, label if label is not None else run)], "run string, label string"
        ).withColumn("committed_at", F.current_timestamp())
        commit.write.mode("append").parquet(f"{self.path}/commits")
        return run


class VersionedTable:
    """A table replaced as a whole; every version is a new folder, committed afterwards.

    One writer at a time: two concurrent writers would both claim the next
    version number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.log = RunLog(spark, f"{self.path}/log", T.StructType(
            [T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())]
        ))

    def current_version(self) -> tuple[int, str] | None:
        latest = self.log.read().agg(F.max_by(F.struct("version", "folder"), "version").alias("v"))
        row = latest.collect()[0]["v"]
        return None if row is None else (row["version"], row["folder"])

    def read(self) -> DataFrame:
        current = self.current_version()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/versions/{current[1]}")

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and commit it; returns the version number."""
        current = self.current_version()
        version = 1 if current is None else current[0] + 1
        folder = new_run_id()
        df.select(*[F.col(f"`{f.name}`") for f in self.schema.fields]).write.mode("errorifexists").parquet(
            f"{self.path}/versions/{folder}"
        )
        self.log.append(self.spark.createDataFrame([(version, folder)], "version long, folder string"))
        return version


class BucketedTable:
    """A table in buckets, each replaced on its own; a committed run tells where its buckets lie.

    Readers see all buckets of a run or none of them. The files of other buckets are left alone. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.log = RunLog(spark, f"{self.path}/log", T.DataType.fromDDL("bucket long, folder string"))

    def folders(self) -> dict[int, str]:
        """Where the current rows of each bucket are."""
        latest = self.log.read().groupBy("bucket").agg(F.max("folder").alias("folder"))  # folders sort by time
        return {r["bucket"]: f"{self.path}/data/{r['folder']}/bucket={r['bucket']}" for r in latest.collect()}

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """All current rows, or those of some ``buckets``."""
        paths = [folder for bucket, folder in self.folders().items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, df: DataFrame) -> None:
        """Put the rows of ``df`` in place of all rows of the buckets that they name in their column ``bucket``.

        Rows that were dealt out by ``bucket`` beforehand make one file for each bucket.
        """
        folder = new_run_id()
        rows = df.select(*[F.col(f"`{f.name}`") for f in self.schema.fields], "bucket")
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        written = self.spark.read.parquet(f"{self.path}/data/{folder}").select(F.col("bucket").cast("long").alias("bucket")).distinct()
        self.log.append(written.withColumn("folder", F.lit(folder)))


class FileLog:
    """Which files of a growing table a job has taken in, so that its next run reads only new or rewritten ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = RunLog(spark, path, T.DataType.fromDDL("file string, modified timestamp, size long"))

    def news(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of ``table`` in files not taken in, and those files; ``table`` must be read from files directly.

        Finding the files reads no columns.
        """
        meta = [F.col(f"_metadata.{name}").alias(alias) for name, alias in
                (("file_path", "file"), ("file_modification_time", "modified"), ("file_size", "size"))]
        files, known = table.select(*meta).distinct(), self.log.read().drop("run")
        fresh = materialize(files.join(known, files.columns, "left_anti"), "new-files")
        if known.isEmpty():
            return table, fresh
        # A literal list lets Spark skip the other files when it plans the scan.
        return table.where(F.col("_metadata.file_path").isin([r["file"] for r in fresh.collect()])), fresh

    def take_in(self, files: DataFrame) -> None:
        self.log.append(files)
