"""Where jobs write, and how they publish tables so that readers never see half a write.

Output goes under the shared folder the cluster names in `spark.checkpoint.dir`. A table
version is written in full to its own folder first; only then is it named in the store's
commit log, and readers take the latest committed version. A stopped job leaves an
uncommitted folder that nobody reads, and a rerun writes a new version.

Tables that belong together are committed together: one file of the log names the new
versions of all of them. `snapshot` reads the log once, so a reader has either all of a
commit or nothing of it. Tables that only grow are kept in parts, one for each run; a
committed table that lists the runs says which parts count.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
#: Spark's error conditions for a missing folder and for one without data files.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def output_root(spark: SparkSession) -> str:
    """The shared folder from spark.checkpoint.dir. A local session without one gets a
    fresh folder of its own; a cluster session without one is an error."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if conf.get("spark.master", "").startswith("local"):
        root = tempfile.mkdtemp(prefix="stockflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique to that run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/stockflow/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:6]


def write_version(df: DataFrame, root: str, name: str, version: str) -> DataFrame:
    """Write df as a version of table `name` that nobody reads before it is committed; as written."""
    path = f"{root}/{name}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_versions(spark: SparkSession, root: str, version: str, names: list[str]) -> dict[str, int]:
    """Make the written version of all these tables the current one at once; their row counts."""
    rows = {name: spark.read.parquet(f"{root}/{name}/version={version}").count() for name in names}
    spark.createDataFrame(
        [(name, version, count) for name, count in rows.items()],
        "table_name string, version string, row_count bigint"
    ).coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
    return rows


def commit_table(df: DataFrame, root: str, name: str, version: str | None = None) -> int:
    """Write df as a new version of table `name`, then record the commit. Returns rows."""
    version = version or new_version()
    write_version(df, root, name, version)
    return commit_versions(df.sparkSession, root, version, [name])[name]


def snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All committed tables as they stand at one moment."""
    log = committed(spark, root)
    rows = [] if log is None else log.collect()
    return {r["table_name"]: spark.read.parquet(f"{root}/{r['table_name']}/version={r['version']}") for r in rows}


def write_part(df: DataFrame, root: str, name: str, run: str) -> None:
    """Add one run's rows to a table that grows by runs. They count once a committed table lists the run."""
    df.withColumn("run", F.lit(run)).write.mode("overwrite").parquet(f"{root}/{name}/run-{run}")


def read_parts(runs: DataFrame, root: str, name: str, on: tuple[str, ...] = ("run",)) -> DataFrame:
    """The rows of a growing table that `runs` vouches for, by run or by run and further columns."""
    return runs.sparkSession.read.parquet(f"{root}/{name}/run-*").join(
        runs.select(*on).distinct(), list(on), "left_semi")


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version per table, or None before any commit."""
    log = read_or_none(spark, f"{root}/{COMMITS}")
    if log is None:
        return None
    return log.groupBy("table_name").agg(
        F.max_by("version", "version").alias("version"),
        F.max_by("row_count", "version").alias("row_count"))


def read_version_before(spark: SparkSession, root: str, name: str,
                        version: str) -> DataFrame | None:
    """The latest committed version of a table older than `version`, or None."""
    log = read_or_none(spark, f"{root}/{COMMITS}")
    if log is None:
        return None
    row = log.where((F.col("table_name") == name) & (F.col("version") < version)) \
        .agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        return None
    return spark.read.parquet(f"{root}/{name}/version={row['v']}")


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The latest committed version of a table, or None."""
    log = committed(spark, root)
    if log is None:
        return None
    row = log.where(F.col("table_name") == name).select("version").first()
    if row is None:
        return None
    return spark.read.parquet(f"{root}/{name}/version={row['version']}")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None when nothing has been written there yet. Any other
    failure is raised: a table that can't be read is not an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None
