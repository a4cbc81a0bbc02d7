"""Session construction and scratch-space handling.

Jobs that need to cut lineage or stage output use folders under the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
must name a shared file system. Only in local mode, where no such setting is
given, does the library fall back to a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# JSON objects may repeat a name; the last one counts then, as in databases.
LAST_NAME_COUNTS = ("spark.sql.variant.allowDuplicateKeys", "true")

# Settings every snapfeed session wants: adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting), UTC as the session
# zone so that nothing depends on the machine's clock settings, and no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    LAST_NAME_COUNTS[0]: LAST_NAME_COUNTS[1],
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "snapfeed",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    When neither is set, a local-mode session gets a fresh folder of its own;
    a cluster session is refused, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for it")
        root = tempfile.mkdtemp(prefix="snapfeed-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run."""
    return f"{checkpoint_root(spark)}/snapfeed/{name}-{uuid.uuid4().hex[:12]}"
