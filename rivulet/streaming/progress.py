"""Checkpoint checks shared by the stream jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rivulet.sources import fs


class CheckpointMismatch(RuntimeError):
    """A fresh checkpoint was paired with output that an earlier run wrote."""


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the checkpoint records at least one planned micro-batch, written or not."""
    return any(not n.startswith(".") for n in fs.names(spark, f"{checkpoint.rstrip('/')}/offsets"))


def refuse_fresh_checkpoint(spark: SparkSession, checkpoint: str, *outputs: str) -> None:
    """Refuse to start from an empty checkpoint when an output already holds data.

    Batch ids restart at 0 with a new checkpoint, so such a run would rewrite
    or double earlier results.
    """
    if has_progress(spark, checkpoint):
        return
    for out in outputs:
        if out and (fs.has_files(spark, out) or fs.exists(spark, f"{out.rstrip('/')}/_spark_metadata")):
            raise CheckpointMismatch(
                f"checkpoint {checkpoint} has no progress but {out} holds data; resume with the old checkpoint or write elsewhere"
            )
