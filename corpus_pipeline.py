"""A corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.llm import decontamination, language, lines, packing, similar
from tablekeeper.llm.sampling import held_out

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not among ``dropped``.

    The ids are written first. Spark then knows their size, and sends them to the documents where they are few.
    """
    ids = runtime.materialize(dropped.select("doc_id"), f"{runtime.new_work_dir(docs.sparkSession, 'dropped')}/ids")
    return docs.join(ids, "doc_id", "left_anti").select(COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter, and those that read as random letters."""
    found = language.identify(docs, language.fit(docs.where(~held_out())))
    return without(docs, found.where(~F.col("readable")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a large part of a source's documents carry; ``n_chars`` follows the text.

    Documents that consist mostly of such lines stay whole: near copies must still look alike in the next stage.
    """
    return lines.drop_boilerplate(docs, "source", most_of_text=0.5).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of copies and near copies: four fifths of their runs of five words are common."""
    return without(docs, similar.link_similar(docs, percent=80, size=5).where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a benchmark's text makes up a notable part."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.where(decontamination.is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = runtime.new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = runtime.materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
