"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. Every stage except the last returns the document schema.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.filesystem import list_folder
from cupel.llm.decontamination import drop_contaminated
from cupel.llm.language import identify_language, train_dictionaries
from cupel.llm.packing import pack_documents
from cupel.llm.simhash import drop_near_duplicates
from cupel.llm.substrings import remove_repeated_passages
from cupel.llm.tables import BENCHMARK, DOCUMENTS, held_out
from cupel.llm.tokens import Tokenizer
from cupel.session import build_session
from cupel.sinks.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified confidently, including null text and text with no letters."""
    identified = identify_language(docs, train_dictionaries(docs.filter(~held_out())))
    return _select_document_columns(identified.filter(~F.col("rejected")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping a single copy of the document with the lowest ID in each group."""
    return drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, update ``n_chars`` and drop documents that lose every word."""
    deduplicated = remove_repeated_passages(_select_document_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _select_document_columns(deduplicated.withColumn("n_chars", n_chars))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        _select_document_columns(docs), BENCHMARK.read(spark, sf_dir)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the final result, materializing each as Parquet in the shared scratch directory."""
    scratch = Scratch(spark)
    docs = DOCUMENTS.read(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.release(previous_docs)
    return docs


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but write each stage to a directory named after it under ``output``.

    A rerun resumes after the last completed stage. Nothing is overwritten: partial output from
    a killed run raises an error until its directory is removed.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if "_SUCCESS" not in list_folder(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(DOCUMENTS.struct().names)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training, keeping each stage's result."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets one folder per stage")
    arguments = parser.parse_args()
    write_stages(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
