"""Where jobs persist their outputs, and how tables are replaced without deleting anything.

Outputs live under one shared root: the ``amity.output.dir`` setting when
present, else ``spark.checkpoint.dir`` -- the folder every executor of the
cluster can reach -- else, in local mode, the session's warehouse folder.  Each job writes
under ``<root>/amity/<release>/<job>/<input-id>``, where ``<input-id>`` is derived
from the input folder, so runs over different inputs never mix and
state written by one release is never resumed by another.

Nothing a previous run wrote is ever removed or overwritten:

* plain outputs go to a new folder for every call of a job, so the result of
  an earlier call stays readable;
* resumable stages and replaceable tables record each committed output in an
  append-only log; readers follow the newest log entry, so they see either
  the old output or the new one, never a half-written one.  A write stopped
  midway leaves files that no log entry points to.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F

OUTPUT_DIR_CONF = "amity.output.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from the session's settings.

    The warehouse folder serves in local mode only: on a cluster it may be a
    folder that each machine has for itself.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a folder when the session has none.

    The cluster's ``spark.checkpoint.dir`` is used whenever it is set; only
    otherwise is a folder under the output root chosen.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{output_root(spark)}/amity/_checkpoints")


def run_id(spark: SparkSession) -> str:
    """Identifier of this run: the Spark application id."""
    return spark.sparkContext.applicationId


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Folder of ``job`` over ``tables_dir``; stable across runs of one release, for resumable state."""
    from amity import __version__
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/amity/{__version__}/{job}/{digest}"


def run_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A new folder for the outputs of one call of ``job``; no other call writes there."""
    return f"{job_folder(spark, job, tables_dir)}/runs/{run_id(spark)}/{uuid.uuid4().hex}"


def files_digest(spark: SparkSession, *paths: str) -> str:
    """Changes when any file under ``paths`` is added, removed or rewritten; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr(tuple(found)).encode()).hexdigest()[:12]


def _log_path(table: str) -> str:
    return f"{table}/_log"


def record_all(spark: SparkSession, table: str, paths: dict[str, str], sequence: int | None = None) -> None:
    """Append log entries saying that each path holds a committed output for its key.

    All entries go into one file, which appears at once: readers see all of
    them or none.
    """
    now = time.time_ns()
    seq = now if sequence is None else int(sequence)
    entries = spark.createDataFrame([(key, seq, now, path) for key, path in paths.items()],
                                    "key string, sequence bigint, committed_ns bigint, path string")
    entries.coalesce(1).write.mode("append").parquet(_log_path(table))


def record(spark: SparkSession, table: str, path: str, key: str = "", sequence: int | None = None) -> None:
    """Append a log entry saying that ``path`` holds a committed output for ``key``."""
    record_all(spark, table, {key: path}, sequence)


def log_entries(spark: SparkSession, table: str) -> list[Row]:
    """All log entries, oldest first; none when nothing was committed."""
    try:
        return spark.read.parquet(_log_path(table)).orderBy("sequence", "committed_ns").collect()
    except AnalysisException:
        return []


def newest_release(spark: SparkSession, table: str) -> dict[str, str]:
    """The paths that were recorded together last, by key."""
    entries = log_entries(spark, table)
    return {e.key: e.path for e in entries if e.sequence == entries[-1].sequence}


def committed_path(spark: SparkSession, table: str, key: str = "",
                   before_sequence: int | None = None) -> str | None:
    """Path of the newest committed output for ``key``, optionally with a sequence below a bound."""
    try:
        log = spark.read.parquet(_log_path(table)).where(F.col("key") == key)
    except AnalysisException:
        return None
    if before_sequence is not None:
        log = log.where(F.col("sequence") < before_sequence)
    newest = log.orderBy(F.desc("sequence"), F.desc("committed_ns")).limit(1).collect()
    return newest[0].path if newest else None


def publish_version(df: DataFrame, table: str, fmt: str = "parquet", key: str = "",
                    sequence: int | None = None) -> str:
    """Write ``df`` as the newest version of ``table`` and return its path.

    The data goes to a fresh folder; only after it is committed does a log
    entry make it the current version.
    """
    spark = df.sparkSession
    path = f"{table}/data/{run_id(spark)}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    record(spark, table, path, key, sequence)
    return path


def read_latest_version(spark: SparkSession, table: str, fmt: str = "parquet", key: str = "") -> DataFrame | None:
    """The current version of ``table``, or None when none was published."""
    path = committed_path(spark, table, key)
    return None if path is None else spark.read.format(fmt).load(path)


def write_round(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Used between rounds of iterative jobs: a written table starts a fresh
    lineage and a fresh size estimate, so neither the plan nor the
    optimizer's row-count guesses grow with the number of rounds, and a lost
    executor costs at most one round.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/amity-rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
