"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before has kept.  ``run`` writes every stage's result
as Parquet under the session's output folder, so a lost executor repeats at most
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluwatch.llm.columns import set_aside
from fluwatch.llm.jobs import END_ID, low_quality_labels, read, tokenizer_path
from fluwatch.llm.latent_leaks import add_leaks
from fluwatch.llm.packing import pack
from fluwatch.llm.pii_votes import learn_patterns, redact
from fluwatch.llm.quality_rules import apply_quality_rules
from fluwatch.llm.simhash_anchors import keep_one_per_group
from fluwatch.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return apply_quality_rules(set_aside(docs), low_quality_labels(spark, sf_dir)).filter("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return add_leaks(set_aside(docs), read(spark, sf_dir, "benchmark")).filter(F.size("leaks") == 0).select("_row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring ``n_chars`` up to date."""
    return redact(docs, learn_patterns(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality rules", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, path = read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
