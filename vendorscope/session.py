"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "vendorscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    Adaptive query execution stays on so Spark can coalesce small shuffle
    partitions, split skewed join partitions and turn a join into a broadcast
    join once the real size of one side is known.  The session time zone is
    UTC; the tables store wall-clock timestamps that are read as UTC.

    ``shuffle_partitions`` is set only when given: on a cluster the
    configured count (sized so a partition fits an executor's memory at the
    data's scale) stays in force, and adaptive execution coalesces it down
    where a stage turns out small.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    It comes from the session (``spark.checkpoint.dir`` or the directory set
    with ``SparkContext.setCheckpointDir``).  Jobs that need to cut lineage or
    stage intermediate tables write below it, never to a machine-local
    temporary folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        # getCheckpointDir returns a per-application subfolder; stage work
        # next to it so several applications can share the configured root.
        return found.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError(
        "No shared work folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach.")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` has a checkpoint dir; return the shared root."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
