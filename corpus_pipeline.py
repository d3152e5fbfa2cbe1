"""Prepare documents for training: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
`labels` and `benchmark` tables. All stages except the last preserve their input columns. Every
stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import unique_column_name
from tiffinhouse.llm.bpe import BytePairEncoding, encode_texts, read_ranks
from tiffinhouse.llm.corpus import prepare_for_text_udfs, read_table
from tiffinhouse.llm.decontamination import drop_contaminated
from tiffinhouse.llm.jaccard import drop_near_duplicates
from tiffinhouse.llm.quality import QUALITY_THRESHOLD
from tiffinhouse.llm.queries import fit_quality_classifier
from tiffinhouse.llm.secret_scan import mask_secrets
from tiffinhouse.runtime.scratch import materialize, temporary_paths
from tiffinhouse.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below the quality threshold. Null text is scored as an empty string."""
    docs, score_col = prepare_for_text_udfs(docs), unique_column_name(docs, "_score")
    scored_df = fit_quality_classifier(docs, sf_dir).score(docs, score_col)
    return scored_df.where(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest `doc_id`."""
    return drop_near_duplicates(prepare_for_text_udfs(docs))


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(
        prepare_for_text_udfs(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` where the text changed. No rows are dropped."""
    hash_col = unique_column_name(docs, "_before")
    masked_df = mask_secrets(
        prepare_for_text_udfs(docs).withColumn(hash_col, F.xxhash64("text"))
    )
    if "n_chars" in docs.columns:
        text_changed = F.xxhash64("text") != F.col(hash_col)
        n_chars = F.when(text_changed, F.length("text")).otherwise(F.col("n_chars"))
        masked_df = masked_df.withColumn("n_chars", n_chars)
    return masked_df.drop(hash_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text yields no tokens."""
    return encode_texts(
        prepare_for_text_udfs(docs), BytePairEncoding(read_ranks())
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secret_scan", mask_credentials),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared checkpoint directory, so losing an executor
    only recomputes part of one stage. Intermediate outputs are deleted at the end.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_paths(spark, "corpus") as paths:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), next(paths))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    source_dir, output_dir = sys.argv[1:]
    run(build_session(), source_dir).write.parquet(output_dir)
