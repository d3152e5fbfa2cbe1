"""Exact Jaccard similarity self-join on word n-grams, using blocked matrix multiplication.

The incidence matrix has a row per document and a column per n-gram, so multiplying it by its
transpose gives all pairwise overlaps. Most of that product is pruned without losing any matches:

1. Documents with identical shingle sets share a row, and columns with a single entry are dropped.
2. A match requires an overlap of at least `percent` percent of each set, so rows with fewer
   remaining entries are dropped.
3. Prefix filtering: by the same bound, matching rows share one of their rarest columns (their
   *prefix*). Rows are grouped into bounded-size blocks, and each row is compared only with blocks
   that share one of its prefix columns and contain a row of compatible size.
4. In a group of similar rows that spans several blocks (a *crowd*), the rows close to the common
   text all match each other. Links within this *clique* are counted directly, and its rows are
   multiplied only with rows outside it.

Each tile (a pair of blocks) is multiplied in one task, which returns per-row link counts and a
spanning forest. Even a huge group of near duplicates is therefore never expanded into pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import (
    apply_batch_udf,
    lengths_to_offsets,
    unique_column_name,
    row_key,
    sanitize_text,
)
from tiffinhouse.llm.overlap import overlap_counts
from tiffinhouse.llm.postings import Postings, find_shared_keys
from tiffinhouse.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts
from tiffinhouse.operators.components import connected_components
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import materialize, temporary_paths

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80

BLOCK_ROWS = 1 << 10
BLOCK_ENTRIES = 1 << 18

_ORDERED_PASSES = 3
_NO_CLIQUE = 0


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Returns all columns except `text`, plus `n_shingles`, `n_links` (the number of other rows this
    row matches) and `component_id` (the minimum `doc_id` in its connected component).

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A null or blank text has no shingles and no links. Duplicate rows
    link to each other. A row with a null `doc_id` is linked normally but never supplies the
    component ID. Shingles and shingle sets are compared by 64-bit hashes.
    """
    match_col = unique_column_name(docs, "_match")
    with temporary_paths(docs.sparkSession, "jaccard") as paths:
        matched = _compute_matches(docs, match_col, shingle_words, percent, paths)
        result_cols = {
            name: F.col(match_col)[name]
            for name in ("n_shingles", "component_id", "n_links")
        }
        return materialize(matched.withColumns(result_cols).drop(match_col))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each component of `link_similar_documents`.

    Documents without words are never treated as near duplicates. Exact duplicate rows are always
    reduced to one, whether or not they contain words.
    """
    key_col = unique_column_name(docs, "_key")
    with temporary_paths(docs.sparkSession, "jaccard") as paths:
        keyed = docs.select("doc_id", "text", row_key().alias(key_col))
        matched = _compute_matches(keyed, "match", shingle_words, percent, paths)
        empty_doc_key = F.when(F.col("match.n_shingles") == 0, F.col(key_col))
        min_key = F.min(F.struct(F.isnull("doc_id"), key_col))[key_col].alias(key_col)
        retained_keys = materialize(
            matched.groupBy("match.component", empty_doc_key)
            .agg(min_key)
            .select(key_col)
        )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(retained_keys, key_col, "semi")
        .drop(key_col)
    )


def _compute_matches(
    docs: DataFrame, match: str, shingle_words: int, percent: int, paths: Iterator[str]
) -> DataFrame:
    """Drop `text` and add the match results as a struct column named by `match`."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    summary = apply_batch_udf(
        partial(_summarize_shingle_sets, shingle_words),
        sanitize_text(),
        "row long, size long",
    )
    summarized = materialize(docs.withColumn(match, summary).drop("text"), next(paths))
    non_empty_docs = summarized.select(f"{match}.*", "doc_id").where(F.col("size") > 0)
    shingle_sets = non_empty_docs.groupBy("row").agg(
        F.max("size").alias("size"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("least_id"),
    )

    build_postings = partial(_build_shingle_postings, shingle_words)
    shared_shingles = find_shared_keys(
        docs.select(sanitize_text()), build_postings, False, next(paths)
    )
    matrix = shared_shingles.toDF("row", "columns").join(
        shingle_sets.drop("least_id"), "row"
    )
    matrix = materialize(
        matrix.where(F.size("columns") >= _min_overlap(percent)), next(paths)
    )
    forest = materialize(_build_spanning_forest(matrix, percent, paths), next(paths))

    edges = forest.select(F.col("row").alias("a"), F.col("root").alias("b"))
    components = connected_components(edges, next(paths), _ORDERED_PASSES).toDF(
        "row", "component"
    )
    link_counts = forest.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    shingle_sets = shingle_sets.join(components, "row", "left").join(
        link_counts, "row", "left"
    )
    shingle_sets = shingle_sets.withColumn("component", F.coalesce("component", "row"))
    linked_sets = shingle_sets.where(F.col("n_links") > 0)
    component_ids = linked_sets.groupBy("component").agg(
        F.min("least_id").alias("name")
    )
    set_result_struct = F.struct(
        "component",
        F.coalesce("name", "least_id").alias("component_id"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )

    row_col = unique_column_name(summarized, "_row")
    result_col = unique_column_name(summarized, "_found")
    set_results = (
        lookup_join(shingle_sets, component_ids, "component")
        .select("row", set_result_struct)
        .toDF(row_col, result_col)
    )
    match_struct = F.struct(
        F.col(match)["size"].alias("n_shingles"),
        F.col(result_col)["component"].alias("component"),
        F.coalesce(F.col(result_col)["component_id"], "doc_id").alias("component_id"),
        F.zeroifnull(F.col(result_col)["n_links"]).alias("n_links"),
    )
    joined = lookup_join(
        summarized.withColumn(row_col, F.col(match)["row"]), set_results, row_col
    )
    return joined.withColumn(match, match_struct).drop(row_col, result_col)


def _min_overlap(percent: int) -> Column:
    return F.expr(f"(size * {percent} + 99) div 100")


def _build_spanning_forest(
    matrix: DataFrame, percent: int, paths: Iterator[str]
) -> DataFrame:
    """Return each linked `row` with its `root` and `n_links`, once per tile or clique."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, percent)

    prefixes = materialize(_select_prefix_columns(matrix, percent), next(paths))
    anchored = materialize(_assign_anchors(prefixes), next(paths))
    cliques = materialize(_find_cliques(anchored, matrix, percent), next(paths))
    blocked_prefixes = prefixes.join(
        materialize(_assign_blocks(anchored, cliques), next(paths)), "row"
    )
    tiles = _visits(blocked_prefixes).join(matrix, "row").groupBy("low", "high")
    tile_links = tiles.applyInArrow(
        link_tile, "row bigint, root bigint, n_links bigint"
    )
    return tile_links.unionByName(_link_cliques(cliques))


def _select_prefix_columns(matrix: DataFrame, percent: int) -> DataFrame:
    """Select enough of each row's rarest columns that any matching row must share at least one.

    `reach` is the maximum size of a matching row whose rarest shared column is this one.
    """
    entries = matrix.select(
        "row",
        "size",
        F.size("columns").alias("entries"),
        F.explode("columns").alias("column"),
    )
    with_counts = lookup_join(entries, entries.groupBy("column").count(), "column")
    rank = F.row_number().over(Window.partitionBy("row").orderBy("count", "column"))
    ranked = with_counts.withColumn(
        "rest", (F.col("entries") - rank + 1).cast("bigint")
    )
    in_prefix = (F.col("rest") >= _min_overlap(percent)) & (F.col("count") > 1)
    max_match_size = F.expr(f"rest * {100 + percent} div {percent} - size as reach")
    return ranked.where(in_prefix).select(
        "row", "size", "entries", "column", max_match_size
    )


def _assign_anchors(prefixes: DataFrame) -> DataFrame:
    """Compute each row's `anchor` (minimum row ID sharing a prefix column) and block `load`."""
    min_rows = prefixes.groupBy("column").agg(F.min("row").alias("first"))
    load = F.greatest(F.max("entries"), F.lit(BLOCK_ENTRIES // BLOCK_ROWS)).alias(
        "load"
    )
    anchor = F.min("first").alias("anchor")
    return lookup_join(prefixes, min_rows, "column").groupBy("row").agg(anchor, load)


def _find_cliques(anchored: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Find the rows in each oversized `anchor` group that are guaranteed to match each other.

    A group's core is the set of columns present in more than half of its rows, so it is at most
    twice the average row length. Two rows containing `a` and `b` of the `c` core columns overlap
    in at least `a + b - c`. A row belongs to the clique if its contribution to that bound,
    `a - c / 2`, meets the threshold for its own size.
    """
    totals = anchored.groupBy("anchor").agg(
        F.count("*").alias("rows"), F.sum("load").alias("all")
    )
    oversized_groups = totals.where(F.col("all") > BLOCK_ENTRIES)
    members = lookup_join(anchored, oversized_groups, "anchor", how="inner").join(
        matrix, "row"
    )
    entries = members.select("anchor", "rows", F.explode("columns").alias("column"))
    majority_columns = (
        entries.groupBy(*entries.columns)
        .count()
        .where(2 * F.col("count") > F.col("rows"))
    )
    cores = majority_columns.groupBy("anchor").agg(
        F.collect_list("column").alias("core")
    )

    core_overlap = F.size(F.array_intersect("columns", "core")).cast("bigint")
    in_clique = (100 + percent) * (
        2 * core_overlap - F.size("core")
    ) >= 2 * percent * F.col("size")
    with_cores = lookup_join(members, cores, "anchor", how="inner")
    return with_cores.where(in_clique).select("row", "anchor", "copies")


def _link_cliques(cliques: DataFrame) -> DataFrame:
    root = F.min("row").alias("root")
    doc_count = F.sum("copies").alias("documents")
    members = lookup_join(
        cliques, cliques.groupBy("anchor").agg(root, doc_count), "anchor"
    )
    return members.select(
        "row", "root", (F.col("documents") - F.col("copies")).alias("n_links")
    )


def _assign_blocks(anchored: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign each row to a `block`. The grouping reduces the tile count without affecting results.

    An anchor's clique rows and its remaining rows are salted separately, over enough blocks to keep
    each near the size limits. `crowd` identifies a clique, or a group of remaining rows that spans
    several blocks.
    """
    flagged = anchored.join(
        cliques.select("row", F.lit(True).alias("settled")), "row", "left"
    )
    rows = flagged.fillna({"settled": False}).withColumn(
        "group", F.xxhash64("anchor", "settled")
    )
    salt_counts = rows.groupBy("group").agg(
        F.ceil(F.sum("load") / BLOCK_ENTRIES).alias("salts")
    )
    block_id = F.xxhash64("group", F.pmod("row", "salts")).alias("block")
    group_id = F.when(
        F.col("settled") | (F.col("salts") > 1), F.col("group")
    ).otherwise(_NO_CLIQUE)
    return lookup_join(rows, salt_counts, "group").select(
        "row", block_id, group_id.alias("crowd"), "settled"
    )


def _visits(placed: DataFrame) -> DataFrame:
    """Return each row and its `block` once per tile (`low`, `high`) where it may have a match.

    Candidate blocks are first filtered per `crowd` group, so a group's rows are never joined with
    blocks that none of them can match.
    """

    def aggregate_size_bounds(*group_cols: str) -> DataFrame:
        return placed.groupBy(*group_cols).agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )

    partner_cols = ["partner", "partner_crowd", "partner_size", "partner_reach"]
    block_bounds = aggregate_size_bounds("column", "block", "crowd").toDF(
        "column", *partner_cols
    )
    sizes_compatible = (F.col("size") <= F.col("partner_reach")) & (
        F.col("partner_size") <= F.col("reach")
    )
    same_clique = F.col("settled") & (F.col("crowd") == F.col("partner_crowd"))
    group_bounds = aggregate_size_bounds("column", "crowd", "settled").where(
        F.col("crowd") != _NO_CLIQUE
    )
    group_candidates = group_bounds.join(block_bounds, "column").where(
        sizes_compatible & ~same_clique
    )
    ungrouped_candidates = block_bounds.withColumn("crowd", F.lit(_NO_CLIQUE))
    candidate_blocks = ungrouped_candidates.unionByName(
        group_candidates.select(ungrouped_candidates.columns)
    )

    tile_cols = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    candidates = placed.join(candidate_blocks, ["column", "crowd"]).where(
        sizes_compatible
    )
    return candidates.select("row", "block", *tile_cols).distinct()


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the minimum connected row ID and the link count for each linked row in a tile."""
    tile = tile.sort_by("row")
    rows, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("row", "size", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    columns = tile["columns"].combine_chunks()
    overlaps = overlap_counts(columns.take(left), columns.take(right))

    is_match = (100 + percent) * overlaps >= percent * (
        sizes[left, None] + sizes[right]
    )
    src, dst = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    src, dst = left[src], right[dst]
    n_links = np.zeros(len(rows), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    roots = rows[_connected_components(len(rows), src, dst)]
    return pa.table({"row": rows, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _connected_components(count: int, src: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum node, using hooking and path compression."""
    roots = np.arange(count)
    while (roots[src] != roots[other]).any():
        edge_roots = roots[src], roots[other]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_shingle_sets(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's row ID (a hash of its shingle set) and its sorted, distinct shingle hashes."""
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    starts, sizes, counts = words.shingles(shingle_words)
    shingle_sets = []
    for hashes in np.split(
        words.hashes(starts, sizes), lengths_to_offsets(counts)[1:-1]
    ):
        hashes.sort()
        shingle_sets.append(
            np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        )
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64).view(
            np.int64
        ),
        shingle_sets,
    )


def _summarize_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    row_ids, shingle_sets = _build_shingle_sets(shingle_words, texts)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(row_ids), pa.array(sizes)], ["row", "size"]
    )


def _build_shingle_postings(shingle_words: int, batch: pa.RecordBatch) -> Postings:
    sets_by_row = dict(zip(*_build_shingle_sets(shingle_words, batch["text"])))
    keys = np.concatenate(list(sets_by_row.values()))
    return Postings(
        np.repeat(list(sets_by_row), list(map(len, sets_by_row.values()))), keys, keys
    )
