"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.storage import join_uri

_PARTITIONS_PER_NARROW_FILE = 32


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A location below ``spark.checkpoint.dir`` that nothing else uses."""
    app_dir = f"salesmart-{spark.sparkContext.applicationId}"
    return join_uri(_get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``out_dir``, or a new scratch path if that is unset."""
    return join_uri(out_dir, name) if out_dir else new_scratch_dir(spark, name)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The result is bound to ``spark``, which defaults to the input's session.
    """
    spark = spark or rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "step")
    rows.write.parquet(scratch_dir, compression=compression)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write fewer files for narrow rows such as ids or counts.

    Shuffle partitions are sized for full records. Writing and reopening one small file per
    partition would cost more than repartitioning.
    """
    spark = rows.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_NARROW_FILE
    )
    return materialize(
        rows.repartition(max(num_files, spark.sparkContext.defaultParallelism))
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()
