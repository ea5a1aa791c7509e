"""Session helpers: the shared checkpoint folder and fresh output locations."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.bankpanel.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Operators that must fix an intermediate result (for example the slices of a
    distributed global ranking) cut lineage with ``DataFrame.checkpoint``, which
    writes to the folder that the cluster names in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # folder of its own is as durable as its executors.
        local = tempfile.mkdtemp(prefix="bankpanel-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", local)
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def output_root(spark: SparkSession) -> str:
    """Where jobs write their outputs when the caller names no folder.

    ``spark.bankpanel.output.dir`` wins; otherwise a ``bankpanel-output`` folder next
    to the checkpoint data is used, which is shared storage on a cluster.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/bankpanel-output"


def new_run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED_CONF = "spark.bankpanel.shipped.zip"


def ship_package(spark: SparkSession) -> None:
    """Makes the ``bankpanel`` package importable in Python workers (once per session).

    Needed where executors run library code by reference, such as the Stata
    data source.  The package is zipped into a fresh temporary folder on the
    driver and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="bankpanel-pkg-"), "bankpanel.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, target)
