"""Session settings and shared storage locations for the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Report days and months are calendar days in UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Request bodies follow JavaScript's JSON.parse, where a repeated key keeps
    # its last value instead of failing the whole body.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

OUTPUT_DIR_KEY = "showroom.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators rely on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut lineage there. A session without one is refused rather
    than falling back to a machine-local folder.
    """
    sc = spark.sparkContext
    location = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared, durable path)"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(location)
    return location


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their new snapshots and reports.

    ``showroom.output.dir`` when set, else ``showroom-output`` inside the
    checkpoint folder.
    """
    location = spark.conf.get(OUTPUT_DIR_KEY, None)
    if location:
        return location.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/showroom-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and continue from it.

    Used between steps that read the same intermediate result more than
    once, and between rounds of iterative jobs: the result is computed once,
    written to the checkpoint folder (shared and durable on a cluster), and
    later steps start from those files, so a lost executor costs a re-read
    rather than a recomputation, and plans never grow with the rounds.
    ``name`` labels the step for readers of the code and logs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame) -> DataFrame:
    """Like ``stage``, through a written table.

    A checkpoint keeps the size that its plan was thought to have. What one round
    of a long iteration hands to the next must not, since these estimates multiply
    with every join.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
