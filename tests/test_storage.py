"""Tests for keyed tables, quarantine, change history, the state table and scratch storage."""

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import create_df, metered, rows
from tiffinhouse.operators.constraints import ConstraintViolation
from tiffinhouse.runtime.files import Directory, Journal
from tiffinhouse.runtime.scratch import materialize, get_scratch_root, temporary_path
from tiffinhouse.storage.spec import ForeignKey, TableSpec

BASIC_SPEC = TableSpec("test", "plain", {"k": "string", "v": "int"}, key=("k",))
GENERATED_ID_SPEC = TableSpec(
    "test",
    "numbered",
    {"id": "bigint", **BASIC_SPEC.columns},
    key=("k",),
    generates_id=True,
)


@pytest.fixture
def batch(spark):
    """Return a factory that builds a batch from key-value pairs, flagging negatives as invalid."""

    def build(**values):
        records = [(k, v, "negative" if v and v < 0 else "") for k, v in values.items()]
        return create_df(spark, "k string, v int, problems string", records)

    return build


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_table_is_empty_before_first_load(warehouse):
    assert warehouse.read(BASIC_SPEC).dtypes == [("k", "string"), ("v", "int")]
    assert (
        rows(warehouse.read(BASIC_SPEC)) == rows(warehouse.quarantine(BASIC_SPEC)) == []
    )


def test_upsert_inserts_and_updates_but_never_deletes(warehouse, batch, any_size):
    warehouse.table(BASIC_SPEC).upsert(batch(a=1, b=2, c=3))
    warehouse.table(BASIC_SPEC).upsert(batch(b=None, c=3, d=4))
    assert rows(warehouse.read(BASIC_SPEC)) == [
        ("a", 1),
        ("b", None),
        ("c", 3),
        ("d", 4),
    ]


def test_replace_writes_only_changes_and_is_idempotent(warehouse, batch):
    table = warehouse.table(BASIC_SPEC)
    table.replace(batch(a=1, b=2, c=3))
    for _ in range(2):
        table.replace(batch(a=1, b=9))
    assert table.snapshot().seq == 2 and table.unused_folders() == []
    assert rows(table.snapshot().since(1).touched(), "k", "v") == [
        ("b", 2),
        ("b", 9),
        ("c", 3),
    ]
    assert rows(table.snapshot(1).accepted()) == [("a", 1), ("b", 2), ("c", 3)]


def test_scoped_replace_preserves_rows_outside_scope(warehouse, batch):
    warehouse.table(BASIC_SPEC).replace(batch(a=1, b=2, c=3))
    warehouse.table(BASIC_SPEC).replace(
        batch(d=4), within=lambda df: df.where("k > 'b'")
    )
    assert rows(warehouse.read(BASIC_SPEC)) == [("a", 1), ("b", 2), ("d", 4)]


def test_upsert_matches_keys_with_special_characters(warehouse, batch, as_if_large):
    keys = [
        "",
        "plain-1",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "é\x00\n",
        "-- x",
        "a;b",
    ]
    for value in (1, 2):
        warehouse.table(BASIC_SPEC).upsert(batch(**dict.fromkeys(keys, value)))
    assert rows(warehouse.read(BASIC_SPEC)) == [(key, 2) for key in sorted(keys)]


def test_upsert_ignores_older_versions(warehouse, batch, any_size):
    spec = replace(BASIC_SPEC, newest_by=("v",))
    warehouse.table(spec).upsert(batch(a=5, b=5))
    warehouse.table(spec).upsert(batch(a=4, b=6))
    assert rows(warehouse.read(spec)) == [("a", 5), ("b", 6)]


def test_surrogate_keys_survive_updates_and_quarantine_and_are_never_reused(
    warehouse, batch
):
    table = warehouse.table(GENERATED_ID_SPEC)
    table.replace(batch(a=1, b=2))
    initial_ids = dict(rows(warehouse.read(GENERATED_ID_SPEC), "k", "id"))
    table.replace(batch(a=-1))
    assert rows(warehouse.read(GENERATED_ID_SPEC)) == []
    assert rows(warehouse.quarantine(GENERATED_ID_SPEC)) == [
        (initial_ids["a"], "a", -1, "negative")
    ]

    table.replace(batch(a=7, c=8))
    final_ids = dict(rows(warehouse.read(GENERATED_ID_SPEC), "k", "id"))
    assert final_ids["a"] == initial_ids["a"] and final_ids["c"] > max(
        initial_ids.values()
    )
    assert rows(warehouse.quarantine(GENERATED_ID_SPEC)) == []


def test_surrogate_key_generation_does_not_shuffle(spark, warehouse, tmp_path):
    with metered(spark, tmp_path) as metrics:
        warehouse.table(GENERATED_ID_SPEC).upsert(
            spark.range(1000).selectExpr("id as k", "1 as v")
        )
    assert metrics["shuffled"] == 0
    assert len(set(rows(warehouse.read(GENERATED_ID_SPEC), "id"))) == 1000


def test_random_upserts_with_compaction_match_reference_dict(
    warehouse, batch, as_if_large
):
    rng = random.Random(3)
    table = warehouse.table(replace(BASIC_SPEC, summed=("v",)))
    expected = {f"k{n}": n for n in range(40)}
    table.upsert(batch(**expected))
    for _ in range(10):
        previous_seq = table.snapshot().seq
        values = {f"k{rng.randrange(36, 44)}": rng.randint(-3, 3) for _ in range(4)}
        changed = {k: v for k, v in values.items() if expected.get(k) != v}
        table.upsert(batch(**values))
        expected |= values

        snapshot = table.snapshot()
        assert len(snapshot.loads) <= 2
        assert rows(snapshot.since(previous_seq).rows(), "k", "v") == sorted(
            changed.items()
        )
        assert rows(snapshot.accepted()) == sorted(
            x for x in expected.items() if x[1] >= 0
        )
        assert rows(snapshot.held(), "k", "v") == sorted(
            x for x in expected.items() if x[1] < 0
        )
        assert snapshot.accepted_count + snapshot.held_count == len(expected)
        assert snapshot.control_sum("v") == sum(v for v in expected.values() if v >= 0)
    assert table.unused_folders()


def test_failed_load_leaves_table_unchanged(spark, warehouse, batch):
    warehouse.table(BASIC_SPEC).upsert(batch(a=1))
    failing_df = spark.range(100).selectExpr(
        "id as k", "if(id = 99, raise_error('x'), 1) as v"
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.table(BASIC_SPEC).upsert(failing_df)
    assert rows(warehouse.read(BASIC_SPEC)) == [("a", 1)]


def test_audit_rejects_duplicate_keys_and_dangling_foreign_keys(
    spark, warehouse, batch
):
    warehouse.table(GENERATED_ID_SPEC).upsert(batch(a=1))
    ((parent_id,),) = rows(warehouse.read(GENERATED_ID_SPEC), "id")
    child_spec = replace(
        BASIC_SPEC, links=(ForeignKey("v", "k", GENERATED_ID_SPEC, "k"),), audited=True
    )

    records = [("a", parent_id), ("a", parent_id), ("b", parent_id + 1), ("c", None)]
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.table(child_spec).upsert(create_df(spark, "k string, v int", records))
    assert exc_info.value.broken == {"dangling v": 2, "repeated key": 1}
    assert (
        rows(warehouse.read(child_spec)) == []
        and warehouse.table(child_spec).unused_folders() == []
    )

    warehouse.table(child_spec).upsert(batch(a=parent_id))
    assert rows(warehouse.read(child_spec)) == [("a", parent_id)]


def test_state_table_contains_latest_cursor_per_workflow(warehouse):
    assert warehouse.cursors.get("a") == {} and rows(warehouse.cursors.as_table()) == []
    for position in range(11):
        warehouse.cursors.save("a", {"last_loaded_id": position})
        assert warehouse.cursors.get("a") == {"last_loaded_id": position}
    warehouse.cursors.save("b", {})
    saved = rows(warehouse.cursors.as_table())
    assert saved == [(1, "b", "{}"), (11, "a", '{"last_loaded_id": 10}')]


def test_second_writer_cannot_overwrite_journal_entry(spark, tmp_path):
    Journal(spark, tmp_path).write(1, {"writer": 1})
    with pytest.raises(FileExistsError):
        Journal(spark, tmp_path).write(1, {"writer": 2})
    assert Journal(spark, tmp_path).read(1) == {"writer": 1}


def test_discard_rejects_paths_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Directory(spark, tmp_path).discard("precious")
    assert (tmp_path / "precious").exists()


def test_temporary_path_is_under_scratch_root_and_cleaned_up(spark):
    with temporary_path(spark, "test") as path:
        assert path.startswith(get_scratch_root(spark))
        assert materialize(spark.range(3), path).count() == 3
    assert not Path(path.removeprefix("file:")).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
