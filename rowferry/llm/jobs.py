"""Jobs that run each corpus operator on a directory of tables and report per-row results."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.byte_pairs import Vocabulary, encode_texts
from rowferry.llm.chat_audit import audit_text_conversations
from rowferry.llm.decontamination import mark_contamination
from rowferry.llm.licenses import scan_licenses
from rowferry.llm.merkle import Manifest, proof_siblings
from rowferry.llm.mixing import cyclic_weights, measure_texts, plan_mix
from rowferry.llm.near_duplicates import near_duplicate_groups
from rowferry.llm.neighbours import nearest_neighbours
from rowferry.llm.odd_sketches import Likeness
from rowferry.llm.periodic_runs import mark_runs, most_repeated_run
from rowferry.llm.sharding import assign_shards
from rowferry.llm.token_counts import with_prefix_counts
from rowferry.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rowferry.llm.url_rules import apply_url_rules
from rowferry.operators.frames import constant_rows
from rowferry.storage import store

N_SHARDS = 24

# The document columns covered by a manifest.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# The crawl policy, as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table stored as either a single Parquet file or a directory of them."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_stride == 0), k
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Shuffle documents into shards and list each one's shard, slot, stored size and checksum.

    The size includes an 8-byte id, and null and empty texts both have checksum 0. Shards are
    balanced by row count, so ``law`` is ``rows``. Adding a shard reassigns all rows, so
    ``grown_shard`` is null. The text column is read once and is never shuffled or materialized.
    """
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(store(doc_stats), n_shards).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources by weight and report each document's sampled word count as ``taken``."""
    docs = read_table(spark, data_dir, "documents")
    metrics = measure_texts(F.col("doc_id"), F.col("text"), seed)
    doc_stats = store(docs.withColumns(metrics).select("doc_id", "source", *metrics))
    weights = cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    mix_plan = plan_mix(doc_stats, weights, **{name: F.col(name) for name in metrics})
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Likeness(shingle_words)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% split whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licences that each document matches or contains, and their strictest terms."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the tokens of every document, and flag those that exceed the context ``limit``.

    The tokenizer defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_prefix_counts(docs, tokenizer_path or _default_tokenizer_path()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests to compare with another tokenizer's.

    Uses the same default tokenizer as ``token_lengths``.
    """
    vocabulary = Vocabulary.read(tokenizer_path or _default_tokenizer_path())
    docs = read_table(spark, data_dir, "documents")
    token_ids = F.col("token_ids")
    return encode_texts(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(vocabulary.decode(token_ids), 256).alias("decoded_sha256"),
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation and compute turn and loss mask checksums from the output."""
    return audit_text_conversations(read_table(spark, data_dir, "conversations"))


def build_document_manifest(docs: DataFrame, path: str | None = None) -> Manifest:
    """Build a Merkle manifest of the documents, with a subroot for each language."""
    return Manifest.build(docs, DOCUMENT_FIELDS, path)


def build_verification_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify documents against a manifest, reporting each proof as a digest of its siblings."""
    proof_digest = F.sha2(F.array_join(proof_siblings(F.col("proof")), ""), 256).alias(
        "proof_sha256"
    )
    verified = manifest.verify(docs)
    return verified.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def document_proofs(
    spark: SparkSession, data_dir: str, manifest_path: str | None = None
) -> DataFrame:
    """Verify every document against a stored manifest, or a newly built one if no path is given."""
    docs = read_table(spark, data_dir, "documents")
    manifest = (
        Manifest.read(spark, manifest_path)
        if manifest_path
        else build_document_manifest(docs)
    )
    return build_verification_report(manifest, docs)


def build_repetition_report(docs: DataFrame) -> DataFrame:
    """Report each document's most repeated run, with digests of all its runs and collapsed text."""

    def serialize_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    marked = mark_runs(docs.select("doc_id", "text"))
    return marked.withColumn("best", most_repeated_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", serialize_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs of repeated text in each document."""
    return build_repetition_report(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block every page by its URL. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    policy = constant_rows(spark, rules, verdict="string", host="string", path="string")
    return apply_url_rules(pages, policy).drop("url")


def _default_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
