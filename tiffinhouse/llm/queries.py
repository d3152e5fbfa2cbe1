"""Jobs that run each operator on a directory of tables, replacing long outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.llm.bpe import BytePairEncoding, decode_ids, encode_texts, read_ranks
from tiffinhouse.llm.corpus import in_fold, read_table
from tiffinhouse.llm.decontamination import find_contamination
from tiffinhouse.llm.extraction import MainTextExtractor
from tiffinhouse.llm.jaccard import link_similar_documents
from tiffinhouse.llm.language_model import score_corpus
from tiffinhouse.llm.page_layouts import generate_synthetic_pages
from tiffinhouse.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from tiffinhouse.llm.sharding import (
    DEFAULT_SHARD_BYTES,
    assign_shards,
    shard_id,
    text_bytes,
)
from tiffinhouse.llm.substrings import remove_repeated_passages

# Folds held out from training for model evaluation.
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, training on synthetic layouts of the pages' own words."""
    pages = read_table(spark, source_dir, "pages")
    extracted = MainTextExtractor.fit(generate_synthetic_pages(pages)).extract(pages)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise matched items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, source_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words removed by passage deduplication and hash the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    docs = read_table(spark, source_dir, "documents")
    return (
        fit_quality_classifier(docs, source_dir)
        .score(docs)
        .select(
            "doc_id",
            in_fold(QUALITY_TEST_FOLD).alias("held_out"),
            "score",
            (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def fit_quality_classifier(docs: DataFrame, source_dir: str) -> QualityClassifier:
    """Train a classifier on `docs` using the labels in `source_dir`, excluding the test fold."""
    labels = read_table(docs.sparkSession, source_dir, "labels")
    return QualityClassifier.fit(docs, labels.where(~in_fold(QUALITY_TEST_FOLD)))


def token_round_trip(
    spark: SparkSession, source_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoding = BytePairEncoding(read_ranks(rank_file))
    encoded = encode_texts(
        read_table(spark, source_dir, "documents"), encoding, packed=True
    )
    return decode_ids(
        encoded.select("doc_id", "n_tokens", "token_ids"), encoding
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_scores(
    spark: SparkSession, source_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and unigram baseline."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_corpus(
        docs, ~in_fold(LANGUAGE_TEST_FOLD), read_ranks(rank_file)
    ).select(
        "doc_id",
        in_fold(LANGUAGE_TEST_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and edge count."""
    docs = read_table(spark, source_dir, "documents")
    return link_similar_documents(docs.select("doc_id", "text"))


def shard_assignment(
    spark: SparkSession, source_dir: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Return each document's size and assigned shard, with the shard's depth and size."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, max_bytes).select(
        "doc_id",
        text_bytes().alias("n_bytes"),
        shard_id(F.col("shard.prefix")).alias("shard_id"),
        F.length("shard.prefix").alias("depth"),
        F.col("shard.n_rows").alias("shard_rows"),
        F.col("shard.n_bytes").alias("shard_bytes"),
    )
