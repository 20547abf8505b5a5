"""Run a pipeline of corpus stages with checkpoints, so that an interrupted run can resume.

Each stage attempt writes a new Parquet table, followed by an empty success marker of the same name.
Only tables with a marker are read, so the output of a failed attempt needs no cleanup.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from quadrille import filesystem
from quadrille.llm.corpus import read_documents
from quadrille.workspace import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named ``stages`` on the documents in ``data_dir``, checkpointing each in ``output_dir``.

    A stage is skipped if ``output_dir`` holds its result for the same input: the same document files
    (by path, size and modification time) and the same upstream stages. Stages are identified by name
    only, so rename a stage or use a new ``output_dir`` when its code or parameters change.
    """
    df = read_documents(spark, data_dir)
    version = _fingerprint_input_files(df)
    for name, stage in stages:
        marker_dir = f"{output_dir}/{name}/_finished/{version}"
        if completed_versions := filesystem.list_names(spark, marker_dir):
            version = completed_versions[0]
        else:
            version = uuid.uuid4().hex
            with scratch_scope(spark):
                stage(spark, df, data_dir).write.parquet(
                    f"{output_dir}/{name}/{version}"
                )
            filesystem.write_text(spark, f"{marker_dir}/{version}", "")
        path = f"{output_dir}/{name}/{version}"
        log.info(
            "stage %s %s in %s",
            name,
            "was found" if completed_versions else "is kept",
            path,
        )
        df = spark.read.parquet(path)
    return df


def _fingerprint_input_files(df: DataFrame) -> str:
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    combined_hash = (
        df.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
        or 0
    )
    return f"{combined_hash % (1 << 64):016x}"
