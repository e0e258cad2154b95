"""Where jobs put what they write: the shared folder named by ``spark.checkpoint.dir``.

On a cluster that setting names a folder every executor can reach, and it is
also where ``DataFrame.checkpoint`` cuts lineage.  Only a local session with
the setting unset gets a folder of its own, so single-machine runs work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared work folder, also installed as the RDD checkpoint folder."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not root:
        if sc.applicationId in _LOCAL_ROOTS:
            return _LOCAL_ROOTS[sc.applicationId]
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
        else:
            root = tempfile.mkdtemp(prefix="brokerlens-")
        _LOCAL_ROOTS[sc.applicationId] = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the work root that no earlier run used."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
