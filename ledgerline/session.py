"""Where jobs keep their durable outputs.

Jobs that write tables (validated loads, the mart, quarantines, streaming checkpoints)
put them under the shared folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at storage every executor can reach; the library never invents a
machine-local folder there. Only a local-mode session without the setting gets a
private temporary folder, which is what unit tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for durable job output (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
