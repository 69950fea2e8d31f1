"""Where jobs write: new snapshot folders under the shared output root.

Every run writes to a fresh folder and never overwrites a path that is being
read. The root is the ``out_dir`` a caller passes, else the session's
``spark.checkpoint.dir`` (a folder every executor can reach on a cluster). Only
a local-mode session without that setting falls back to a private temporary
folder on the one machine it runs on.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: An empty file of this name marks a run as complete.
COMPLETE = "_COMPLETE"
#: Folder of the runs that a run is made of.
STEPS = "steps"
#: Compression of stored survey tables. Tokens are hexadecimal text, which it halves, unlike Spark's default.
TABLE_CODEC = "zstd"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting one up only for local sessions without it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="pulseboard-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """The folder under which jobs write; ``out_dir`` wins over the session's checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else checkpoint_root(spark)


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``{root}/{job}/{utc time}-{random}``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{output_root(spark, out_dir)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    files, path = _file_system(spark, path)
    return files.exists(path)


def mark_complete(spark: SparkSession, run: str) -> None:
    """Let readers count the folder ``run`` from now on."""
    files, mark = _file_system(spark, f"{run}/{COMPLETE}")
    files.create(mark, True).close()


@contextmanager
def new_run(spark: SparkSession, job: str, out_dir: str | None = None) -> Iterator[str]:
    """A fresh folder for one run of ``job``, marked as complete once the block ends without an error.

    A run may write several tables. Readers go by the mark (see :func:`runs_of`),
    so they see all of these tables or none.
    """
    run = new_run_dir(spark, job, out_dir)
    yield run
    mark_complete(spark, run)


def runs_of(spark: SparkSession, out_dir: str) -> list[str]:
    """The folders of the complete runs that jobs left under ``out_dir``, oldest first.

    Behind the folder of the original tables they make a job read the tables as
    those runs left them: ``team_kpis(spark, [tables, *runs_of(spark, out_dir)])``.
    A run that failed or is not through yet does not count. A job that runs other
    jobs keeps their runs in its own folder, so they count with it or not at all.
    """
    files, marks = _file_system(spark, f"{out_dir.rstrip('/')}/*/*/{COMPLETE}")
    found = sorted((mark.getPath().getParent().getName(), mark.getPath().getParent().toString()) for mark in files.globStatus(marks) or [])
    return [step for _, run in found for step in (runs_of(spark, f"{run}/{STEPS}") or [run])]


def write_snapshot(df: DataFrame, path: str, rows_in_memory: int | None = None, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back.

    Reading back cuts the lineage, so non-deterministic columns such as fresh
    tokens are computed exactly once and every later reader sees the same values.
    For rows of several megabytes, ``rows_in_memory`` bounds how many a task holds
    while it writes or reads; Parquet by itself looks at their size every 100 rows only.
    ``codec`` is the compression, by default the session's.
    """
    options = ({"parquet.block.row.count.limit": rows_in_memory} if rows_in_memory else {}) | ({"compression": codec} if codec else {})
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_responses(df: DataFrame, path: str, like: DataFrame) -> DataFrame:
    """Write response rows in the layout of ``like``: by week if it carries ``week_start``, else flat.

    Returns the written rows read back, with the columns of ``df``.
    """
    if "week_start" not in like.columns:
        return write_snapshot(df, path, codec=TABLE_CODEC)
    from pyspark.sql import functions as F

    rows = df.drop("week_start") if "week_start" in df.columns else df
    rows.withColumn("week_start", F.trunc(F.to_date("submitted_at"), "week")).write.mode("errorifexists").partitionBy(
        "week_start"
    ).parquet(path, compression=TABLE_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the session's checkpoint folder (survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_by_week(responses: DataFrame, path: str) -> None:
    """Write responses partitioned by their Monday ``week_start``, the layout that time filters prune.

    Readers get ``week_start`` as an extra DATE column; every time-range filter
    of the library then also filters that column, so a lookback or an ingest
    batch reads only the weeks it needs.
    """
    from pyspark.sql import functions as F

    week = F.trunc(F.to_date("submitted_at"), "week")
    responses.withColumn("week_start", week).write.mode("errorifexists").partitionBy("week_start").parquet(path)
