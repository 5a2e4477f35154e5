"""From raw documents to a training mixture, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm import jobs
from lodgeflow.sources.tables import new_work_dir, read_table

#: Each stage takes (spark, docs, folder) and works on all that the one before kept.
STAGES = [
    ("quality", jobs.keep_good_documents),
    ("shared_lines", jobs.drop_shared_lines),
    ("near_duplicates", jobs.keep_one_of_near_duplicates),
    ("benchmarks", jobs.drop_contaminated),
    ("mixture", jobs.mix_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`; each result is stored in the session's shared folder."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
