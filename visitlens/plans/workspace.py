"""Where jobs keep the tables and checkpoints they create.

A cluster names a shared folder in ``spark.checkpoint.dir``; every table and
stream checkpoint a job creates goes below it.  Only a local session (tests,
a laptop) without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session that has none."""
    configured = spark.conf.get(_SETTING, None)
    if configured:
        return configured
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext handle can only use the configured folder.
        raise RuntimeError(f"set {_SETTING} to a folder every executor can reach") from None
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if not context.master.startswith("local"):
        raise RuntimeError(f"set {_SETTING} to a folder every executor can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="visitlens-"))
    return context.getCheckpointDir()


@dataclass(frozen=True)
class Workspace:
    """A fresh folder and table-name prefix for one run."""

    root: str
    prefix: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def table(self, name: str) -> str:
        return f"{self.prefix}_{name}"


def new_workspace(spark: SparkSession, purpose: str) -> Workspace:
    """A new, empty workspace under the shared folder."""
    token = uuid.uuid4().hex[:12]
    clean = re.sub(r"[^a-z0-9_]", "_", purpose.lower())
    root = os.path.join(shared_dir(spark), "visitlens", f"{clean}-{token}")
    return Workspace(root=root, prefix=f"vl_{clean}_{token}")
