"""Jobs that apply the corpus operators to full tables with production settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, lit, zeroifnull

from panelspark.llm.chat import format_conversations
from panelspark.llm.expressions import null_to_empty
from panelspark.llm.extraction import (
    SAMPLE_PAGES,
    extract_main_text,
    fit_block_classifier,
)
from panelspark.llm.jaccard import jaccard_join
from panelspark.llm.mixing import Mix, mix_sources, count_sampled_words
from panelspark.llm.nn_descent import build_index, nearest_neighbours
from panelspark.llm.pieces import encode_texts, read_vocabulary
from panelspark.llm.quality import RULE_NAMES, apply_quality_rules
from panelspark.llm.sharding import assign_shards, rendezvous_shard
from panelspark.llm.spans import remove_repeated_spans
from panelspark.llm.tables import load
from panelspark.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rules_df

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)


def build_chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training example with loss on the assistant's turns."""
    return format_conversations(load(spark, data_dir, "conversations"))


def build_shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Build a manifest of documents in equally weighted shards, with sizes and checksums.

    ``size`` is the text length in bytes plus one separator. ``law`` records that the shard depends
    only on the key. ``grown_shard`` is the document's shard if one more shard were added.
    """
    text_bytes = null_to_empty("text").cast("binary")
    records = load(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard("doc_id", [1] * (shards + 1))
    return assign_shards(records, [1] * shards).withColumn(
        "grown_shard", shard_after_resize
    )


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip decoding check."""
    encoded = encode_texts(
        docs.select("doc_id", "text"), read_vocabulary(model_path), verify=True
    )
    n_tokens = zeroifnull(array_size("token_ids")).cast("long")
    return encoded.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), "round_trip"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and verify the round trip."""
    return tokenize(load(spark, data_dir, "documents"), model_path)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(load(spark, data_dir, "documents"))


def evaluate_url_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Return whether each page's URL is allowed, and by which rule. Unmatched URLs are allowed."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, rules)).drop("url")


def build_weighted_mix(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> Mix:
    """Build a corpus-sized mix, assigning ``weights`` round-robin to sources in name order."""
    return mix_sources(docs, lit(list(weights))[col("source_nr") % len(weights)])


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Count the words sampled from each document by a weighted mix of the sources."""
    return count_sampled_words(
        build_weighted_mix(load(spark, data_dir, "documents"), weights)
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_spans(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    evaluated = apply_quality_rules(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removed_line_cols = [f"n_{name}_lines" for name in RULE_NAMES]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share", *removed_line_cols
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return nearest_neighbours(build_index(embeddings), queries, k)


def extract_page_texts(
    spark: SparkSession, data_dir: str, sample_pages: int = SAMPLE_PAGES
) -> DataFrame:
    """Extract the main text of every page, using a classifier fitted on ``sample_pages`` pages."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_classifier(pages, sample_pages))
