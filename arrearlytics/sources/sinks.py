"""Dataset sinks: marts and series written per as-of date, plus a manifest.

Every dataset is a Parquet folder partitioned by ``as_of``.  A write
replaces exactly the ``as_of=<date>`` partition of its date and leaves every
other date untouched.  The date's earlier rows stay readable until the new
ones are complete, so a write that fails changes nothing.  Row counts are
taken with an ``Observation`` during the write, so no dataset is read twice.

The marts of one date belong together.  A run writes them to the folder that
the date's last finished run did not use, and its manifest entry, written last,
names that folder.  Readers go through the manifest, so a run that stops half
way leaves the earlier marts as they were.  Two runs for one date must not
overlap.

Outputs go under a root folder given by the caller, or, by default, under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arrearlytics.functions.calendar import as_date

MANIFEST_SCHEMA = (
    "dataset string, data_fetch_date date, data_source string, row_count bigint, query_time timestamp, "
    "folder string, source_stamp string"
)

# The folders that runs for one date write their marts to in turn.
MART_FOLDERS = ("marts", "marts_in_turn")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share.

    It is the one the session names in ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a temporary folder.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not named:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            named = tempfile.mkdtemp(prefix="checkpoints-")
        sc.setCheckpointDir(named)
    return named or sc.getCheckpointDir()


def output_root(spark: SparkSession, output: str | None = None) -> str:
    """The folder run outputs go to: ``output``, else ``arrearlytics`` in the shared folder."""
    return output or os.path.join(shared_folder(spark), "arrearlytics")


def dataset_path(root: str, kind: str, name: str) -> str:
    return os.path.join(root, kind, name)


def write_dataset(df: DataFrame, path: str, as_of) -> int:
    """Write ``df`` as the ``as_of`` partition of the dataset at ``path``.

    Only that partition is replaced, once the new rows are complete.  Returns
    the number of rows written.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.withColumn("as_of", F.lit(as_date(as_of))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path))
    rows = int(obs.get["rows"])
    if not rows:  # which leaves no partition to replace the earlier one
        df.limit(0).write.mode("overwrite").parquet(partition_path(path, as_of))
    return rows


def write_dates(df: DataFrame, path: str, dates) -> dict[_dt.date, int]:
    """Write the rows of ``dates`` by their column ``as_of``, each date as its partition, like ``write_dataset``.

    Returns the number of rows of each date.
    """
    obs = Observation()
    counts = [F.count_if(F.col("as_of") == F.lit(d)).alias(d.isoformat()) for d in dates]
    (df.where(F.col("as_of").isin(*dates)).observe(obs, *counts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path))
    rows = {d: int(obs.get[d.isoformat()]) for d in dates}
    for d in (d for d, n in rows.items() if not n):
        df.drop("as_of").limit(0).write.mode("overwrite").parquet(partition_path(path, d))
    return rows


def partition_path(path: str, as_of) -> str:
    """The folder holding one as-of date of a dataset."""
    return os.path.join(path, f"as_of={as_date(as_of).isoformat()}")


def read_dataset(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """A written dataset: every date, or only the folder of ``as_of``.

    Reading one date opens that date's folder directly, so neither the file
    listing nor the schema discovery grows with the number of dates kept.
    """
    if as_of is None:
        return spark.read.parquet(path)
    d = as_date(as_of)
    return spark.read.parquet(partition_path(path, d)).withColumn("as_of", F.lit(d))


def write_all(datasets: dict[str, DataFrame], root: str, kind: str, as_of, parallel: int = 4) -> dict[str, int]:
    """Write several datasets of one as-of date; up to ``parallel`` Spark jobs
    run at once.  Returns each dataset's row count."""
    def one(item):
        name, df = item
        return name, write_dataset(df, dataset_path(root, kind, name), as_of)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(one, datasets.items()))


def write_manifest(spark: SparkSession, root: str, as_of, counts: dict[str, int], sources: dict[str, str],
                   folder: str = MART_FOLDERS[0], source_stamp: str | None = None) -> DataFrame:
    """Record a finished run for ``as_of``, one manifest row per dataset, and return these rows.

    They replace that date's earlier ones for every reader, all at once: a
    run's rows are one file, which is added to the manifest when complete.
    ``folder`` says where the datasets are, ``source_stamp`` what they were
    built from (see ``tables.source_stamp``).
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    t = as_date(as_of)
    rows = [(name, t, sources.get(name), int(n), now, folder, source_stamp) for name, n in counts.items()]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
    path = os.path.join(root, "manifest")
    manifest.withColumn("as_of", F.lit(t)).write.mode("append").partitionBy("as_of").parquet(path)
    return _latest(spark.read.schema(MANIFEST_SCHEMA).parquet(partition_path(path, t)))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest rows of every date's last finished run under ``root``."""
    return _latest(spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(root, "manifest")))


def _latest(manifest: DataFrame) -> DataFrame:
    last = manifest.groupBy("data_fetch_date").agg(F.max("query_time").alias("query_time"))
    return manifest.join(F.broadcast(last), ["data_fetch_date", "query_time"], "left_semi")


def finished_runs(spark: SparkSession, root: str) -> dict[_dt.date, tuple[str, str | None]]:
    """Folder and source stamp of the last finished run of each date."""
    try:
        runs = read_manifest(spark, root).select("data_fetch_date", "folder", "source_stamp").distinct().collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["data_fetch_date"]: (r["folder"] or MART_FOLDERS[0], r["source_stamp"]) for r in runs}


def free_folder(finished: dict, as_of) -> str:
    """Where a new run for ``as_of`` writes its marts: not where those of the last finished one are."""
    used = finished.get(as_date(as_of), (None,))[0]
    return MART_FOLDERS[1] if used == MART_FOLDERS[0] else MART_FOLDERS[0]


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate result that is read several times.

    The result is checkpointed (reliably) into the shared folder the session
    names in ``spark.checkpoint.dir``, so every later reference scans that
    copy instead of recomputing it from the sources, and a lost executor
    never sends the work back to the sources.  Spark removes the copy when it
    is no longer used if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
