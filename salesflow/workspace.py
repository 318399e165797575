"""Where jobs keep the files they write.

Jobs that publish tables, keep streaming checkpoints or cut long lineages
need a folder that every executor can see.  On a cluster that folder is the
one named by ``spark.checkpoint.dir``; it is read from the session.  Only when
the setting is absent and Spark runs in local mode (tests, a laptop) does the
library create a private folder of its own and register it as the
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, creating a local one if needed."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs on a cluster need a shared folder for their output")
        key = sc.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="salesflow-")
        root = _LOCAL_ROOTS[key]
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A fresh folder for one run of ``job``: under ``parent`` when given, else under the shared root.

    Jobs write only inside folders made this way, so they never replace
    files that a caller or an earlier run put somewhere.
    """
    if parent:
        return f"{parent.rstrip('/')}/{job}-{uuid.uuid4().hex}"
    return f"{shared_root(spark)}/runs/{job}/{uuid.uuid4().hex}"
