"""Fingerprint and diff texts using Merkle trees built with Spark SQL functions.

Equal roots mean equal texts, and differing branches locate edits. Each line is a paragraph. A
section ends at a blank line or at a content-defined boundary (one paragraph in eight, selected by
hash), so texts without blank lines also have sections and inserting a paragraph only changes its
own section. A tree is a struct of

    root      hex-encoded SHA-256 of the section hashes
    sections  array of `hash` (of its paragraph hashes), `chars` and `paragraphs`,
              an array of `hash` and `chars`

where `chars` counts code points, including one line break per paragraph. Each level is hashed with
its own prefix (domain separation), so a text made of hashes cannot collide with an internal node.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import sanitize_text

_HASH_CHARS = 64
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Add the Merkle `tree` of each `text`, and its root hash as `fingerprint`.

    A null text is treated as empty, giving one empty paragraph. The fingerprint depends only on
    the text, so duplicates share a fingerprint. Runs in time linear in the text length.
    """
    trees = docs.withColumn("tree", merkle_tree(sanitize_text()))
    return trees.withColumn("fingerprint", F.col("tree")["root"])


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text."""

    def build_leaf(line: Column) -> Column:
        return F.struct(
            _hash_node("paragraph", line), (F.length(line) + 1).alias("chars")
        )

    def build_root(sections: Column) -> Column:
        root = _hash_node("document", F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    return _let(
        _let(F.transform(F.split(text, "\n"), build_leaf), _build_sections), build_root
    )


def dice_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice coefficient of two texts' distinct paragraphs.

    The result ranges from 0 to 1. Equal roots short-circuit to 1 without comparing any
    paragraphs.
    """

    def sum_chars(leaves: Column) -> Column:
        chars = F.transform(
            leaves, lambda leaf: F.substr(leaf, F.lit(_HASH_CHARS + 1)).cast("int")
        )
        return _array_sum(chars)

    def compute_dice(pair: Column) -> Column:
        return (
            2
            * sum_chars(F.array_intersect(pair[0], pair[1]))
            / sum_chars(F.flatten(pair))
        )

    leaf_sets = F.array(_distinct_leaves(tree), _distinct_leaves(other))
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        _let(leaf_sets, compute_dice)
    )


def first_diff_offset(tree: Column, other: Column) -> Column:
    """Return the code point offset of the first differing paragraph, or null for equal texts.

    Only paragraphs in the first differing section are compared.
    """

    def find_first_mismatch(nodes: Column, other_nodes: Column) -> Column:
        hash_matches = F.zip_with(
            nodes["hash"], other_nodes["hash"], lambda a, b: a.eqNullSafe(b)
        )
        return F.coalesce(F.array_position(hash_matches, False) - 1, F.lit(0)).cast(
            "int"
        )

    def chars_before(nodes: Column, index: Column) -> Column:
        return F.coalesce(_array_sum(F.slice(nodes["chars"], 1, index)), F.lit(0))

    def compute_offset(section_index: Column) -> Column:
        left, right = (
            F.get(side["sections"], section_index)["paragraphs"]
            for side in (tree, other)
        )
        return chars_before(tree["sections"], section_index) + chars_before(
            left, find_first_mismatch(left, right)
        )

    mismatch_index = find_first_mismatch(tree["sections"], other["sections"])
    return F.when(tree["root"] != other["root"], _let(mismatch_index, compute_offset))


def diff_paragraphs(versions: DataFrame) -> DataFrame:
    """Find the paragraphs that appear in only one of each row's `before` and `after` trees.

    Returns `doc_id`, the `side` containing the paragraph, and its `start` and `end` in that text.
    Rows with equal roots and sections present in both trees are pruned. Rows with a null tree
    produce no output, and repeated rows are deduplicated.
    """
    pair_key = F.struct(
        "doc_id", F.col("before.root").alias("old"), F.col("after.root").alias("new")
    )
    changed = versions.where(F.col("before.root") != F.col("after.root"))
    pairs = changed.select(pair_key.alias("pair"), "before", "after").dropDuplicates(
        ["pair"]
    )
    nodes = pairs.unpivot("pair", ["before", "after"], "side", "node").withColumn(
        "start", F.lit(0)
    )
    for level in ("sections", "paragraphs"):
        children = F.posexplode(F.col("node")[level]).alias("place", "node")
        sibling_window = Window.partitionBy("pair", "side", "start").orderBy("place")
        start = (
            F.col("start")
            + F.sum("node.chars").over(sibling_window)
            - F.col("node.chars")
        )
        hash_window = Window.partitionBy("pair", "node.hash")
        is_unmatched = F.min("side").over(hash_window) == F.max("side").over(
            hash_window
        )
        nodes = nodes.select("pair", "side", "start", children)
        nodes = nodes.withColumns({"start": start, "one_sided": is_unmatched}).where(
            "one_sided"
        )
    end = F.col("start") + F.col("node.chars") - 1
    return nodes.select("pair.doc_id", "side", "start", end.alias("end"))


def _build_sections(leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = F.element_at(leaves, position)
        is_blank = leaf["chars"] == 1
        is_hash_boundary = leaf["hash"] < _SECTION_BOUNDARY_THRESHOLD
        return is_blank | is_hash_boundary | (position == F.size(leaves))

    def build_section(paragraphs: Column) -> Column:
        digest = _hash_node("section", F.array_join(paragraphs["hash"], ""))
        chars = _array_sum(paragraphs["chars"]).alias("chars")
        return F.struct(digest, chars, paragraphs.alias("paragraphs"))

    def split_leaves(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(leaves, start + 1, end - start)
        )

    return F.transform(
        _let(
            F.filter(F.sequence(F.lit(1), F.size(leaves)), is_section_end), split_leaves
        ),
        build_section,
    )


def _distinct_leaves(tree: Column) -> Column:
    """Return the distinct leaves, each encoded as a string of its hash and length.

    Spark intersects string arrays by hashing, but compares structs pairwise.
    """
    leaves = F.flatten(tree["sections"]["paragraphs"])
    encoded = F.transform(
        leaves, lambda leaf: F.concat(leaf["hash"], leaf["chars"].cast("string"))
    )
    return F.array_distinct(encoded)


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256).alias("hash")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; Spark would re-evaluate it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
