"""Defaults shared by the operators, and the scratch-folder rule.

The numeric defaults are the dashboard's constants: 20- and 50-bar price
frames, a 20-bar trailing volume average, ten-row rankings and a 10,000-row
overview cap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SHORT_FRAME = 20
LONG_FRAME = 50
VOLUME_FRAME = 20
RANK_LIMIT = 10
OVERVIEW_CAP = 10_000


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``).

    Jobs write staging copies here (never to a machine-local folder), so an
    executor can be lost without losing the staged data.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/quotelake/{name}-{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``, or the
    folder already set on the SparkContext)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root
