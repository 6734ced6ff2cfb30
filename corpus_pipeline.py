"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept, written as Parquet; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.llm.decontamination import benchmark_matches
from scanvault.llm.near_duplicates import near_duplicate_classes
from scanvault.llm.packing import pack, word_vocabulary
from scanvault.llm.repetition import repetition_rules
from scanvault.llm.secrets import find_secrets, fit_filter
from scanvault.session import new_output_dir


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that pass the repetition rules."""
    return repetition_rules(docs).where("repetition.kept").drop("repetition")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicate_classes(docs).where("near.first").drop("near")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents without a benchmark item; texts are matched by digest, as ids may be null.

    Items of one or two words stand in ordinary prose and are no sign of a benchmark.
    """
    keyed = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = benchmark_matches(keyed, spark.read.parquet(f"{tables}/benchmark.parquet"), id_column="_digest")
    return keyed.join(found.where("item_words > 2").select("_digest").distinct(), "_digest", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    size = F.length("masked").cast(docs.schema["n_chars"].dataType)
    return find_secrets(docs, fit_filter()).withColumns({"text": F.col("masked"), "n_chars": size}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the remaining documents into sequences of 4096 token ids.

    Python workers serve all stages, so they remember fewer encoded words than for packing alone.
    """
    return pack(docs, word_vocabulary(), remembered_words=150_000)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        path = new_output_dir(spark, stage.__name__)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
