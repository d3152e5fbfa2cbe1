"""Extract the main text of web pages by labelling their leaf blocks with a linear-chain CRF."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import (
    apply_batch_udf,
    bounded_sample,
    lengths_to_offsets,
    map_text_batches,
    sanitize_text,
)
from tiffinhouse.llm.crf import LinearChain
from tiffinhouse.llm.html_blocks import FEATURES, Block, extract_leaf_blocks
from tiffinhouse.runtime.scratch import materialize, temporary_path

MAX_TRAINING_PAGES = 1500

_FEATURE_BYTES = -(-len(FEATURES) // 8)


@dataclass(frozen=True)
class MainTextExtractor:
    chain: LinearChain

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
    ) -> "MainTextExtractor":
        """Train on a hash-based sample of at most `max_pages` pages with `html` and `main_text`.

        `main_text` has one line per block to keep; rows where it is null are skipped. For an
        unlabelled crawl, use `page_layouts.generate_synthetic_pages` to create training data.
        An extractor trained on no pages extracts nothing.
        """
        valid_pages = labelled_pages.where(F.col("main_text").isNotNull())
        pages = valid_pages.select(sanitize_text("html").alias("text"), "main_text")
        with temporary_path(labelled_pages.sparkSession, "blocks") as path:
            sequences = materialize(
                map_text_batches(
                    pages, _to_training_sequences, "features binary, labels binary"
                ),
                path,
            )
            sample = bounded_sample(sequences, "features", max_pages).collect()
        features = _unpack_features(b"".join(page.features for page in sample))
        labels = np.frombuffer(b"".join(page.labels for page in sample), np.uint8)
        lengths = np.array([len(page.labels) for page in sample], np.int64)
        return cls(LinearChain.fit(features, labels, lengths))

    def extract(self, pages: DataFrame, separator: str = " ") -> DataFrame:
        """Add a `text` column with the main-content blocks of `html`, joined by `separator`.

        `text` is empty if the page is null or has no main content. Each page is parsed independently
        and in full, regardless of length, nesting depth or malformed markup. Other columns are preserved.
        """

        def extract_batch(batch: pa.Array) -> pa.Array:
            texts = [
                separator.join(blocks) for blocks in self.main_blocks(batch.to_pylist())
            ]
            return pa.array(texts, pa.string())

        return pages.withColumn(
            "text", apply_batch_udf(extract_batch, sanitize_text("html"), "string")
        )

    def main_blocks(self, pages: Sequence[str]) -> list[list[str]]:
        sequences = [extract_leaf_blocks(html) for html in pages]
        lengths = np.array([len(blocks) for blocks in sequences])
        labels = self.chain.decode(
            _unpack_features(b"".join(map(_pack_features, sequences))), lengths
        )
        return [
            [block.text for block in itertools.compress(blocks, content_mask)]
            for blocks, content_mask in zip(
                sequences, np.split(labels, lengths_to_offsets(lengths)[1:-1])
            )
        ]


def _to_training_sequences(pages: pa.RecordBatch) -> pa.RecordBatch:
    features, labels = [], []
    for html, main_text in zip(
        pages["text"].to_pylist(), pages["main_text"].to_pylist()
    ):
        blocks, content_lines = extract_leaf_blocks(html), {
            " ".join(line.split()) for line in main_text.split("\n")
        }
        features.append(_pack_features(blocks))
        labels.append(bytes(block.text in content_lines for block in blocks))
    return pa.record_batch({"features": features, "labels": labels})


def _pack_features(blocks: list[Block]) -> bytes:
    return b"".join(
        [block.features.to_bytes(_FEATURE_BYTES, "little") for block in blocks]
    )


def _unpack_features(packed: bytes) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(-1, _FEATURE_BYTES)
    return np.unpackbits(rows, axis=1, count=len(FEATURES), bitorder="little")
