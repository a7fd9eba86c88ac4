"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, as a stored table, and the
folder of the other tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, decontaminate, lines, perplexity, simhash
from eventide.llm.jobs import tokenizer_path
from eventide.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules or lie outside their language's perplexity band."""
    return perplexity.judge(docs).where("kept").select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that many documents of a source share."""
    cleaned = lines.drop_boilerplate(docs)
    n_chars = F.when(F.col("n_dropped_lines") > 0, F.length("text").cast("long"))
    return cleaned.withColumn("n_chars", F.coalesce(n_chars, "n_chars")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and their number for every document that is left."""
    ids = bpe.Codec(spark, tokenizer_path()).encode("text")
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn(
        "n_tokens", F.size("token_ids")
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
