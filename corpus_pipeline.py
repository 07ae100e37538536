"""From raw documents to packed training batches, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.  To run all stages, locally or with ``spark-submit``:

    python corpus_pipeline.py /data/tables /data/batches
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import ngram_join, packing, quality_classifier, quality_rules, suffix_dedup
from quayside.session import build_session, new_work_dir
from quayside.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the base limits or a learned rule."""
    return quality_rules.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the compression classifier is sure are bad.

    It learns from the original documents, since the rules leave hardly a bad text to learn from.
    """
    labelled = quality_classifier.labelled_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return quality_classifier.keep_good_documents(docs, labelled)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word n-grams."""
    return ngram_join.one_text_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that stand earlier in the corpus."""
    return suffix_dedup.cut_repeats(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the texts into batches of similar length."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``tables_dir``.

    Null and empty texts fail the quality rules, so they are not packed.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(None, None), tables).write.parquet(output)
