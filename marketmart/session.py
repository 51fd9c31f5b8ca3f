"""Session helpers: UTC time handling and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Dates in this mart are UTC calendar dates; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need to persist intermediate tables (stores, checkpoints of
    streams, staging folders) put them here, never on a machine-local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not path and sc is not None:
        jdir = sc._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and sc is not None and sc.master.startswith("local"):
        # A single-machine session without a shared folder: give it a private one.
        path = tempfile.mkdtemp(prefix="marketmart-")
        sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/marketmart/{purpose}-{uuid.uuid4().hex[:12]}"
