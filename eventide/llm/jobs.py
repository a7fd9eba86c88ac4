"""Jobs over stored tables: each reads a table whole and returns the operator's result.

Every function takes the session and the folder that holds the tables as Parquet.
Digest columns let large texts be compared between runs without moving them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm import (
    bpe, chat, decontaminate, filter_audit, lines, nearest, perplexity, pii, quality, secrets, simhash, warc,
)
from eventide.session import materialize, run_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its token count and the digests of its token ids and decoded text."""
    codec = bpe.Codec(spark, tokenizer_path())
    encoded = _read(spark, folder, "documents").select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(codec.decode("ids")).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document id in its group."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that documents hold, with their places and edits."""
    return decontaminate.contaminated(
        _read(spark, folder, "documents"), _read(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts and perplexity that the quality rules judge, and the verdict."""
    judged = perplexity.judge(
        _read(spark, folder, "documents").select("doc_id", "text", "lang"), keep_text=False
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "lang", "log_perplexity")


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many documents of their source share."""
    return lines.drop_boilerplate(_read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, and all spans."""
    found = secrets.find_secrets(_read(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    known = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        _sha256(joined(known)).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with trees trained on the labelled ones outside the held-out part.

    A quarter of the ids, by checksum, is held out.  The verdict is 1 from a score of 0.7 on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    measured = materialize(
        _read(spark, folder, "documents").select(
            "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
            quality.document_statistics("text").alias("statistics"),
        ),
        "statistics",
    )
    labels = _read(spark, folder, "labels").where("quality IS NOT NULL")
    labelled = measured.where("NOT held_out").join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id"
    )
    trees = quality.fit(labelled)
    scored = measured.select("doc_id", "held_out", quality.score(trees, measured).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_with_pseudonyms(spark: SparkSession, folder: str, key: str = "rotate-me") -> DataFrame:
    """All documents with their personal data replaced by pseudonyms; set a key of your own."""
    return pii.pseudonymize(_read(spark, folder, "documents"), key)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and describe what can be read back from the output.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Every row answers the one
    before it; rows of one turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text",
        F.lit(0.0).alias("score"),
    ).withColumn("parent", F.col("node") - 1)
    done = chat.format_paths(chat.best_paths(messages))
    turns = chat.read_turns(F.col("formatted"))
    joined = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat.masked_text(F.col("formatted"), F.col("loss_mask"))
    return done.select(
        F.col("tree").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        _sha256(joined).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        _sha256(loss).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder and read the archives back."""
    path = run_folder(spark, "warc")
    warc.write_archives(_read(spark, folder, "pages"), path, file_bytes=1 << 24, shard_bytes=1 << 25)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(spark, path).select(columns)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order in which they can run.

    A: under 200 words; B: under half of the words are distinct; C: over 2% capital letters;
    D: one of ``# $ % & * |``; E: the same text as a smaller id.  Documents without a source
    form the part with an empty name.
    """
    flags = _read(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"))
    docs = docs.withColumn("n_words", F.size(words)).withColumn("n_distinct", F.size(F.array_distinct(words)))
    failures = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    marked = filter_audit.failed_filters(docs, failures)
    labelled = marked.join(flags, "doc_id", "left").withColumns(
        {flag: F.coalesce(flag, F.lit(False)) for flag in ("good", "toxic")})
    return filter_audit.audit_orders(filter_audit.count_cells(labelled, copy_bit=16), "ABCDE")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others.

    Components are scaled by 1024 and rounded down, so scores are exact whole numbers.  Vectors
    with components that are null or not finite take no part.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = materialize(_read(spark, folder, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), scaled.alias("vector")), "vectors")
    return nearest.top_k(vectors, vectors.where("id % 100 = 0"), k=10)
