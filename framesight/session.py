"""Spark session settings and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (partition
# coalescing and skew-join splitting) and Arrow batches small enough that a
# batch of large frames still fits in a Python worker.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# A worker holds a batch several times over: as it came, as arrays, and as the frames it gives back.
BATCH_SIZE, SPARKS_BATCH_BYTES, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", 8 << 20


def build_session(master: str | None = None, app_name: str = "framesight",
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Frames are large rows: at Spark's default of 10,000 records an Arrow batch
    # of 640x480 frames would be about 9 GB.  Lower it unless the user set it.
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    ship_package(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone (every time in the data model is UTC) and make
    the package importable on executors.  Envelopes may repeat a field; the last one counts.

    Python workers get frames in batches of at most BATCH_BYTES, unless the user set another size than Spark's default."""
    if spark.conf.get(BATCH_SIZE) == SPARKS_BATCH_BYTES:
        spark.conf.set(BATCH_SIZE, str(BATCH_BYTES))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    Taken from the context's checkpoint folder or ``spark.checkpoint.dir``.  Only
    when the session names neither, as in a local test run, a fresh folder is
    created and registered, so later calls agree.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="framesight-ckpt-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where a plan branches over the output of Python UDFs (which Spark
    never de-duplicates across branches) and to cut long lineages, so the work
    runs once and a lost executor does not replay it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers, once per SparkContext.

    Executors do not see the driver's ``sys.path``; the package's modules are
    zipped and added with ``addPyFile`` so UDFs defined here unpickle anywhere.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    import framesight
    pkg_dir = os.path.dirname(os.path.abspath(framesight.__file__))
    parent = os.path.dirname(pkg_dir)
    folder = tempfile.mkdtemp(prefix="framesight-pkg-")
    zpath = os.path.join(folder, "framesight.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def estimated_bytes(df) -> int | None:
    """Spark's estimate of the size of ``df``, or None where it has none."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < 1 << 60 else None


def has_few_splits(df, bytes_per_split: int = 128 << 20) -> bool:
    """Whether ``df`` is known to be too small to give every core a split of its own."""
    size = estimated_bytes(df)
    return size is not None and size < bytes_per_split * df.sparkSession.sparkContext.defaultParallelism


def task_count(df, bytes_per_task: int = 64 << 20) -> int:
    """Tasks for spreading ``df``: one per ``bytes_per_task`` of its estimated size, and at
    least the cluster's cores.  Where Spark has no estimate, ``spark.sql.shuffle.partitions``."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if size is None:
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(cores, -(-size // bytes_per_task))
