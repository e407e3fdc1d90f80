"""Where jobs keep the tables they write and their checkpoints.

Jobs write their outputs (ledgers, exports, quarantine folders, stream
checkpoints) below one shared folder that every executor can reach.  It is
taken from ``terracarbon.output.dir`` when set, else from the session's
``spark.checkpoint.dir``.  A cluster session that names neither fails
loudly: nothing falls back to a machine-local folder there.  Only a
``local[...]`` session, whose executors all live in this one process, gets a
fresh scratch folder of its own when it names none.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "terracarbon.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Layout version of the tables jobs keep between runs (merge tables, stream
# state, exports).  It is part of every output path, so a release that
# changes what those tables hold starts from fresh folders instead of
# resuming state written by an earlier layout.
STATE_LAYOUT = "s4"


def _local_scratch(spark: SparkSession) -> str | None:
    """A new scratch folder for a local session that names no shared folder; None on a cluster."""
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        return None
    scratch = tempfile.mkdtemp(prefix="terracarbon-")
    spark.conf.set(OUTPUT_CONF, f"{scratch}/outputs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return scratch


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, registered with the SparkContext.

    Call this before ``DataFrame.checkpoint()``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _local_scratch(spark) is None:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for written tables."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    configured = (
        spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/") + "/terracarbon"
    if _local_scratch(spark) is None:
        raise RuntimeError(f"set {OUTPUT_CONF} or {CHECKPOINT_CONF} to a shared folder")
    return spark.conf.get(OUTPUT_CONF).rstrip("/")


def output_dir(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of one job over one input root.

    Different input roots get different folders, so runs over two data sets
    never overwrite each other's tables.  The session's checkpoint folder is
    registered on the way, since jobs that publish tables also checkpoint.
    """
    checkpoint_dir(spark)
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/{STATE_LAYOUT}/{tag}/{job}"
