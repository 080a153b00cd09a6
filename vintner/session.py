"""Session settings and the shared work folder.

Jobs that materialise layers or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``; a machine-local temporary folder
would vanish with the executor that wrote it. Each job run takes a fresh,
uniquely named sub-folder, so reruns never collide and nothing is deleted.

Lineage is cut by writing an intermediate result as a Parquet table there
and reading it back (``materialize``): it is computed once, survives lost
executors, and later stages read only the columns they need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    # Shuffle partitions after coalescing aim at this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits: one task reads at most this much of a Parquet table.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

# Bytes of shuffle data one task should handle before adaptive coalescing.
_SHUFFLE_BYTES_PER_PARTITION = 128 * 1024**2


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input on ``cores`` cores.

    Enough partitions that each holds about 128 MiB of the input, and at
    least two per core; adaptive execution coalesces small ones at run time,
    so erring high costs little while erring low makes tasks spill.
    """
    by_size = -(-int(input_bytes) // _SHUFFLE_BYTES_PER_PARTITION)
    return max(2 * int(cores), by_size, 1)


def build_session(
    app_name: str = "vintner",
    master: str | None = None,
    conf: dict | None = None,
    input_bytes: int | None = None,
    cores: int | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    With ``input_bytes`` and ``cores`` the initial shuffle partition count
    is sized to the data (see ``shuffle_partitions_for``).
    """
    settings = dict(RECOMMENDED_CONF)
    if input_bytes is not None and cores is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes, cores))
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**settings, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    On a cluster it must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach. A single-machine session (``local`` master) without
    one gets a fresh folder in the machine's temporary directory, which all
    of its executors share.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        d = tempfile.mkdtemp(prefix="vintner-")
        spark.sparkContext.setCheckpointDir(d)
        spark.conf.set("spark.checkpoint.dir", d)
    return d.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/vintner-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str, workspace: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    This cuts the lineage: a lost executor re-reads the written files
    instead of recomputing the plan, and each row is computed only once
    however often the result is read.
    """
    path = f"{workspace or new_workspace(df.sparkSession, label)}/{label}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
