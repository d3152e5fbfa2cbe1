"""Tests for the generic DataFrame operators against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, create_df, rows
from tiffinhouse.operators import batching
from tiffinhouse.operators.components import connected_components
from tiffinhouse.operators.constraints import (
    IS_VALID,
    validate_rows,
    find_duplicate_keys,
    orphans,
    not_null_rules,
)
from tiffinhouse.operators.cooccurrence import count_frequent_pairs
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.membership import bloom_semi_join
from tiffinhouse.operators.merge import diff_rows
from tiffinhouse.operators.quantiles import summarize_with_median
from tiffinhouse.operators.running import aggregate_as_of, aggregate_forward_window
from tiffinhouse.operators.selection import top_n_with_ties
from tiffinhouse.operators.surrogates import assign_missing_ids, with_row_number
from tiffinhouse.operators.versions import latest
from tiffinhouse.runtime.scratch import materialize


@pytest.fixture
def dice():
    return random.Random(7)


def generate_events(rng, count):
    start = parse_timestamp("2022-03-13 01:55:00")
    step = timedelta(seconds=7.5)
    return [
        (rng.choice("aaab"), start + step * rng.randrange(90), rng.randint(-9, 9))
        for _ in range(count)
    ]


def test_latest_ranks_null_lowest_and_keeps_null_values(spark):
    versions = [
        ("a", None, 9, "x"),
        ("a", 1, 2, None),
        ("a", 1, 1, "y"),
        ("b", None, 1, "z"),
    ]
    source_df = create_df(spark, "k string, ts int, seq int, v string", versions * 2)
    assert rows(latest(source_df, ["k"], ["ts", "seq"])) == [
        ("a", 1, 2, None),
        ("b", None, 1, "z"),
    ]


def test_lookup_join_never_matches_null_keys(spark):
    child_df = create_df(spark, "k int", [(1,), (2,), (None,)])
    parent_df = create_df(spark, "k int, v string", [(1, "one"), (None, "none")])
    assert rows(lookup_join(child_df, parent_df, "k")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    source_df = spark.range(2_000_000).selectExpr("id", "nullif(string(id), '0') as k")
    keys_df = source_df.where("id < 1000000").selectExpr("k as wanted")
    filtered_df = bloom_semi_join(source_df, keys_df, {"k": "wanted"})
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000000)", "count_if(id >= 1000000)"
    ).first()
    assert matches == 1_000_000 and false_positives < 1000


def test_validate_rows_reports_all_violations_and_passes_null_conditions(spark):
    source_df = create_df(
        spark, "a int, b int", [(1, 1), (None, -1), (2, None), (99, 5), (99, -5)]
    )
    validated_df = validate_rows(
        source_df, not_null_rules("a") | {"negative b": "b >= 0"}
    )
    validated_df = validate_rows(validated_df, {"large a": "a < 10"}, only_if=IS_VALID)
    assert [row.problems for row in validated_df.collect()] == [
        *("", "missing a; negative b", "", "large a", "negative b")
    ]


def test_null_keys_count_as_orphans_but_not_duplicates(spark):
    source_df = create_df(spark, "k int", [(1,), (1,), (2,), (None,), (None,)])
    assert rows(find_duplicate_keys(source_df, "k")) == [(1, 2)]
    assert rows(orphans(source_df, "k", spark.range(2), "id")) == [
        (None,),
        (None,),
        (2,),
    ]


def test_diff_rows_classifies_actions_and_preserves_fixed_columns(spark):
    schema = "k int, name string, v int"
    target_df = create_df(
        spark, schema, [(1, "a", 1), (2, None, 2), (3, "c", None), (None, "n", 0)]
    )
    batch_df = create_df(
        spark, schema, [(2, "B", None), (3, "C", None), (4, "D", 4), (None, "N", 1)]
    )
    diff_df = diff_rows(target_df, batch_df, ["k"], fixed=["name"])
    assert Counter(
        (row.action, row.new and tuple(row.new)) for row in diff_df.collect()
    ) == Counter(
        [
            ("kept", None),
            ("updated", (2, None, None)),
            ("unchanged", (3, "c", None)),
            ("inserted", (4, "D", 4)),
            ("updated", (None, "n", 1)),
        ]
    )


@pytest.mark.parametrize("tasks", [1, 13])
def test_assign_missing_ids_generates_unique_ids_and_preserves_existing(spark, tasks):
    source_df = spark.range(100_000).selectExpr(
        "string(id) as k", "if(id < 50, id + 1, null) as id"
    )
    ids = dict(assign_missing_ids(source_df.repartition(tasks), 50).collect())
    assert len(set(ids.values())) == 100_000
    assert all(ids[str(n)] == n + 1 for n in range(50)) and min(ids.values()) == 1


def test_with_row_number_assigns_consecutive_numbers(spark):
    source_df = spark.range(300_000).selectExpr("md5(string(id)) as k")
    numbered_rows = rows(with_row_number(source_df, ["k"], "n", first=11))
    assert [n for _, n in numbered_rows] == list(range(11, 300_011))


@pytest.mark.parametrize("count", [1, 31, 33, 700, 2999, 3000, 9000])
def test_top_n_with_ties_includes_all_rows_tied_at_cutoff(spark, dice, count):
    values = [(dice.randrange(400), dice.choice(["", "é", "z"])) for _ in range(2000)]
    values += [(100, "z")] * 1000
    cutoff = sorted(values)[min(count, len(values)) - 1]
    source_df = create_df(spark, "a int, b string", values)
    assert rows(top_n_with_ties(source_df, ["a", "b"], count)) == sorted(
        v for v in values if v <= cutoff
    )


def test_top_n_with_ties_recovers_from_underestimated_cutoff(spark, monkeypatch):
    source_df = spark.range(20_000)
    original_sample = type(source_df).sample
    monkeypatch.setattr(
        type(source_df),
        "sample",
        lambda self, fraction, seed: original_sample(self, 20 * fraction, seed),
    )
    assert top_n_with_ties(source_df, ["id"], 5000).agg(
        F.max("id"), F.count("*")
    ).first() == (4999, 5000)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("backwards", [False, True])
def test_aggregate_as_of_matches_range_join(spark, dice, inclusive, backwards):
    events = generate_events(dice, 200)
    probes = [row[:2] for row in generate_events(dice, 80)]

    def compute_expected(key, probe_ts):
        def is_in_range(event_ts):
            return (
                inclusive
                if event_ts == probe_ts
                else (event_ts > probe_ts) == backwards
            )

        values = [v for k, t, v in events if k == key and is_in_range(t)]
        return (sum(values), max(values)) if values else (None, None)

    result_df = aggregate_as_of(
        create_df(spark, "k string, t timestamp_ntz", probes),
        create_df(spark, "k string, t timestamp_ntz, v int", events).selectExpr(
            "*", "v as top"
        ),
        ["k"],
        "t",
        {"v": F.sum, "top": F.max},
        inclusive=inclusive,
        backwards=backwards,
    )
    assert rows(result_df) == [
        (*probe, *compute_expected(*probe)) for probe in sorted(probes)
    ]


def test_aggregate_forward_window_matches_range_join(spark, dice):
    events = generate_events(dice, 60)
    probes = sorted({row[:2] for row in generate_events(dice, 150)})

    def sum_next_minute(key, probe_ts):
        values = [
            v
            for k, t, v in events
            if k == key and probe_ts <= t <= probe_ts + timedelta(minutes=1)
        ]
        return sum(values) if values else None

    result_df = aggregate_forward_window(
        create_df(spark, "k string, t timestamp_ntz", probes),
        create_df(spark, "k string, t timestamp_ntz, v int", events),
        *(["k"], "t", 60, {"v": F.sum}),
    )
    assert rows(result_df) == [(*probe, sum_next_minute(*probe)) for probe in probes]


def test_summarize_with_median_is_exact(spark, dice):
    groups = {size: [dice.randrange(6) for _ in range(size)] for size in range(1, 12)}
    source_df = create_df(
        spark, "k int, v bigint", [(k, v) for k in groups for v in groups[k]]
    )
    assert rows(summarize_with_median(source_df, ["k"], "v")) == [
        (key, len(values), statistics.median(values), max(values))
        for key, values in groups.items()
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1000, n) for n in range(1001, 1300)]
    cycle_edges = [
        (2001, 2000),
        (2000, 2001),
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (4000, 4000),
    ]
    labels = rows(
        connected_components(
            create_df(spark, "a int, b int", chain_edges + star_edges + cycle_edges)
        )
    )
    components = {}
    for node, label in labels:
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == [
        *(list(range(401)), list(range(1000, 1300)), [2000, 2001], [3000, 3001, 3002])
    ]


@pytest.mark.parametrize("tile_items", [3, 64])
def test_count_frequent_pairs_matches_brute_force(spark, dice, tile_items):
    baskets = [
        sorted(dice.sample(range(40), dice.choice([1, 2, 3, 5, 12]))) for _ in range(40)
    ]
    baskets += [
        baskets[0],
        [50, 51],
        [50, 51],
        [50, 51],
        list(range(20, 60)),
        [58, 59],
        [70, 71],
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    source_df = create_df(
        spark, "basket int, items array<int>", list(enumerate(baskets))
    )
    assert rows(count_frequent_pairs(source_df, tile_items)) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_count_frequent_pairs_avoids_pair_explosion_for_huge_basket(spark):
    small_baskets_df = spark.range(0, 100_000, 2).selectExpr(
        "id as basket", "array(id, id + 1) as items"
    )
    huge_basket_df = spark.sql("select -1L as basket, sequence(0L, 99999L) as items")
    pairs_df = count_frequent_pairs(materialize(small_baskets_df.union(huge_basket_df)))
    summary_df = pairs_df.agg(
        F.count("*"), F.max("baskets"), F.max(pairs_df.b - pairs_df.a)
    )
    assert summary_df.first() == (50_000, 2, 1)


@pytest.mark.parametrize("size", [1, 7, 5000])
def test_find_batch_starts_matches_sequential_batching(spark, dice, monkeypatch, size):
    monkeypatch.setattr(batching, "STRETCH_BATCHES", 6)
    group_ends = list(
        itertools.accumulate(dice.choice([1] * 30 + [2, 3, 9, 120]) for _ in range(400))
    )
    expected = [0]
    for end in group_ends[:-1]:
        if end - expected[-1] >= size:
            expected.append(end)
    tie_groups = [(start, end - 1) for start, end in zip([0, *group_ends], group_ends)]
    tie_groups_df = create_df(spark, "first bigint, last bigint", tie_groups)
    starts_df = batching.find_batch_starts(tie_groups_df, group_ends[-1], size)
    assert [start for (start,) in rows(starts_df)] == expected
