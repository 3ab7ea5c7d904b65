"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.sonicat.workspace"

_SHIPPED: set[str] = set()


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "sonicat",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and a UTC clock.

    Settings given to ``spark-submit`` win: the master and the number of
    shuffle partitions are set only when passed here. Without either source
    Spark runs on the local machine.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def settings_for_input(total_input_bytes: int, target_partition_bytes: int = 256 << 20,
                       max_shuffle_partitions: int = 50_000) -> dict[str, str]:
    """Partition sizing for a cluster run over ``total_input_bytes`` of input.

    Scans split files into pieces of ``target_partition_bytes``. Shuffles start
    with one partition per ``target_partition_bytes`` of input, capped at
    ``max_shuffle_partitions``: the jobs shuffle pruned columns or partial
    aggregates, far less than the raw input, and the cap keeps the number of
    shuffle blocks (map tasks times partitions) manageable. Adaptive execution
    then coalesces small partitions towards half the target and splits skewed
    ones. For 100 TB this means about 400,000 scan tasks and 50,000 shuffle
    partitions.
    """
    partitions = min(max_shuffle_partitions, max(8, -(-total_input_bytes // target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def _warehouse(spark: SparkSession) -> str | None:
    """The warehouse folder; None if nobody configured one and tables belong elsewhere.

    The default lies where the session was started, which may be read-only. It
    serves a local session that names no checkpoint folder, and no other.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    default = Path(started_in, "spark-warehouse")
    on_default = urlsplit(warehouse).scheme in ("", "file") and Path(urlsplit(warehouse).path) == default
    alone = spark.sparkContext.master.startswith("local") and not spark.conf.get("spark.checkpoint.dir", None)
    return None if on_default and not alone else warehouse


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the cluster's ``spark.checkpoint.dir``.

    When the session names none (a bare local session), a folder under the
    warehouse directory is registered; a cluster without any shared folder
    configured is refused.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = _warehouse(spark)
        if warehouse is None:
            raise ValueError("tables would be on this machine's own disk, which executors cannot see; "
                             "set spark.checkpoint.dir or spark.sql.warehouse.dir to shared storage")
        configured = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs publish.

    ``spark.sonicat.workspace`` wins; otherwise the warehouse directory, which
    is the session's shared table storage. Without a configured warehouse,
    clusters and sessions that name a checkpoint folder publish beside their
    checkpoints, where later sessions find the tables again.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    # Spark gives every application a folder of its own in the checkpoint folder.
    return f"{_warehouse(spark) or checkpoint_dir(spark).rpartition('/')[0]}/sonicat"


def new_run_id() -> str:
    """Identifier for one run of a job, used to name its private folders."""
    return uuid.uuid4().hex[:16]


class StepTables:
    """Tables that one run writes between its steps, in the shared checkpoint folder.

    Writing and rereading cuts the lineage, survives lost executors and gives
    the planner true sizes for the next step. ``drop`` removes a table of this
    run that no later step reads.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/steps-{new_run_id()}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def folder(self, name: str) -> str:
        """A path for files that the caller writes by other means; ``drop`` removes them too."""
        self._written.add(name)
        return f"{self.root}/{name}"

    def drop(self, name: str) -> None:
        if name in self._written:
            self._written.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per Spark application.

    Functions that run inside tasks are found by import, so every executor
    needs the code, whatever its working directory or Python path.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="sonicat-code-")) / f"{package.name}-{new_run_id()}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)
