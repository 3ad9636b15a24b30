"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the output of the previous one. All but the last return the ``documents``
schema, with ``n_chars`` recomputed from the text. Extra columns are dropped, a null ``lang`` or
``source`` is preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from panelspark.llm.jaccard import drop_near_duplicates
from panelspark.llm.jobs import tokenize, build_weighted_mix
from panelspark.llm.mixing import build_mixed_documents
from panelspark.llm.quality import apply_quality_rules
from panelspark.llm.spans import remove_repeated_spans
from panelspark.llm.tables import load
from panelspark.runtime import new_shared_path


def _as_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    n_chars = length(text_col).cast("long").alias("n_chars")
    return df.select("doc_id", col(text_col).alias("text"), "lang", "source", n_chars)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules and remove failing lines from the rest.

    Null and empty texts are rejected. Duplicate rows are either all kept or all dropped.
    """
    return _as_documents(apply_quality_rules(docs).filter("kept"), "clean_text")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Texts with no words are not clustered and are kept. Duplicate rows collapse to one, and rows
    with a null id are dropped.
    """
    return _as_documents(drop_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur earlier in the corpus and drop documents left empty as a result.

    Null and empty texts and rows with a null id pass through unchanged. Duplicate rows have the
    same spans removed.
    """
    deduped_df = remove_repeated_spans(docs)
    return _as_documents(
        deduped_df.filter((col("removed_words") == 0) | (col("text") != ""))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target share of words.

    Texts with no words and rows with a null id are dropped. Duplicate rows count as one document.
    """
    return _as_documents(build_mixed_documents(docs, build_weighted_mix(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids (null for null text), verified by decoding."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last one.

    Each stage writes to ``<output_dir>/<stage>.parquet``, which must not already exist, and the
    next stage reads from there. ``output_dir`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_shared_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}.parquet")
        docs = load(spark, base_dir, name)
    return docs
