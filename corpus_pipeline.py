"""Corpus preparation: from raw documents to a training mix, in five stages.

Each stage reads what the one before it wrote and passes on the columns of
``documents``; the last adds how the mix takes each document.

    python -c "from corpus_pipeline import run; ..."   # run(spark, folder of tables)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.decontaminate import find_contamination
from hallscope.llm.lines import drop_repeated_lines
from hallscope.llm.mixing import mixed_documents
from hallscope.llm.quality import judge_quality
from hallscope.llm.simhash import drop_near_duplicates
from hallscope.session import work_dir
from hallscope.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds.

    What is left of a document that loses lines is judged again, so that a copy
    does not stay as its few short lines."""
    fewer = judge_quality(drop_repeated_lines(docs)).where("n_dropped = 0 OR quality.kept")
    return fewer.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, distance=2).select(*docs.columns)


def drop_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    found = find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where("NOT hits.contaminated").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the words taken and their places."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_tests),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written to the shared work folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
