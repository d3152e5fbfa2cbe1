"""Previews of load inputs: next batches, API windows, backlog runs and row-limited recomputes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.canonical import to_spaced_json
from tiffinhouse.functions.money import total
from tiffinhouse.functions.times import (
    TIMESTAMP_TYPE,
    timestamp_literal,
    format_timestamp,
)
from tiffinhouse.model.documents import get_latest_deliveries
from tiffinhouse.model.payments import ORDER_LINE_KEY
from tiffinhouse.model.views import open_model
from tiffinhouse.operators.batching import find_batch_starts
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.running import compute_running_aggregates
from tiffinhouse.operators.selection import top_n_with_ties
from tiffinhouse.operators.surrogates import with_row_number
from tiffinhouse.runtime.scratch import materialize_with_metrics
from tiffinhouse.sources import cursor_scans
from tiffinhouse.sources.api_window import DAYS_PER_WEEK
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.paged_api import PAGE_SIZE
from tiffinhouse.sources.schemas import READ_LOG_COLUMNS

# Default batch size limits per run: rows for tables and documents for collections.
BATCH_ROWS = 100_000
BATCH_DOCUMENTS = 10_000


def scan_by_id_cursor(
    spark: SparkSession, source_dir: str, limit: int = BATCH_ROWS
) -> DataFrame:
    """Return the next outbox batch after the cursor in `load_cursors`, with the next cursor."""
    sources = Sources.in_folder(spark, source_dir)
    cursor = cursor_scans.read_saved_cursor(sources["load_cursors"], "bonus_outbox")
    batch = cursor_scans.next_by_id(sources["bonus_outbox"], cursor, limit)
    next_cursor = F.lit(batch.cursor[cursor_scans.LAST_ID_KEY]).cast("bigint")
    return batch.rows.withColumn("next_cursor", next_cursor)


def scan_by_time_cursor(
    spark: SparkSession, source_dir: str, limit: int = BATCH_DOCUMENTS
) -> DataFrame:
    """Return the next batch of orders after the cursor in `load_cursors`, including ties."""
    sources = Sources.in_folder(spark, source_dir)
    cursor = cursor_scans.read_saved_cursor(sources["load_cursors"], "order_docs")
    batch = cursor_scans.next_by_time(sources["order_docs"], cursor, limit)
    documents = batch.rows.select(
        "read_seq", F.col("_id").alias("object_id"), "final_status", "update_ts"
    )
    next_cursor = timestamp_literal(batch.cursor[cursor_scans.LAST_TS_KEY])
    return documents.distinct().withColumn("next_cursor", next_cursor)


def plan_backlog_runs(
    spark: SparkSession, source_dir: str, limit: int = BATCH_DOCUMENTS
) -> DataFrame:
    """Plan the batched runs needed to load all order documents from a new timestamp cursor."""
    documents = Sources.in_folder(spark, source_dir)["order_docs"]
    documents = documents.where(cursor_scans.document_in_scope())
    documents = documents.select("read_seq", "_id", "update_ts").distinct()

    counts_by_ts = documents.groupBy("update_ts").agg(F.count("*").alias("tied"))
    running_counts = compute_running_aggregates(
        counts_by_ts.toDF("update_ts", "so_far"), [], "update_ts", {"so_far": F.sum}
    )
    tie_groups = counts_by_ts.join(running_counts, "update_ts").selectExpr(
        "update_ts", "so_far - tied as first", "so_far - 1 as last"
    )
    tie_groups, metrics = materialize_with_metrics(
        tie_groups, {"total": F.coalesce(F.max("last") + 1, F.lit(0))}
    )

    # Assign each group of tied timestamps to the run that starts fewer than `limit` rows before it.
    batch_starts = find_batch_starts(tie_groups, metrics["total"], limit).selectExpr(
        "first as start",
        f"explode(array(first div {limit}, first div {limit} + 1)) as near",
    )
    run_lookup = tie_groups.withColumn("near", F.expr(f"first div {limit}")).join(
        batch_starts, "near"
    )
    run_lookup = run_lookup.where(
        (F.col("first") - F.col("start")).between(0, limit - 1)
    )
    runs = (
        lookup_join(documents, run_lookup.select("update_ts", "start"), "update_ts")
        .groupBy("start")
        .agg(
            F.max("update_ts").alias("cursor_after"),
            F.count("*").alias("documents"),
            F.count_distinct("_id").alias("orders_count"),
        )
    )
    runs = with_row_number(runs, ["start"], "run_no")
    previous_cursors = runs.selectExpr(
        "run_no + 1 as run_no", "cursor_after as cursor_before"
    )
    return runs.join(previous_cursors, "run_no", "left").select(
        F.col("run_no").cast("int"),
        F.coalesce(
            "cursor_before", timestamp_literal(cursor_scans.INITIAL_CURSOR_TS)
        ).alias("cursor_before"),
        "cursor_after",
        "documents",
        "orders_count",
    )


def scan_api_window(
    spark: SparkSession, source_dir: str, lag_days: int = 1
) -> DataFrame:
    """Count the deliveries each Monday run fetches if its weekly window ends `lag_days` early.

    With a one-day lag, Sunday's deliveries fall outside every window and count as `missed`.
    """
    records = Sources.in_folder(spark, source_dir)["delivery_records"]
    deliveries = get_latest_deliveries(records, "order_ts", "sum").dropna(
        subset=["order_ts"]
    )
    with_run_date = deliveries.withColumn(
        "run_date", F.next_day(F.to_date("order_ts"), "Monday")
    )
    window_from = F.date_sub("run_date", DAYS_PER_WEEK).cast(TIMESTAMP_TYPE)
    window_to = F.date_sub("run_date", lag_days).cast(TIMESTAMP_TYPE)
    in_window = F.col("order_ts") < window_to
    return with_run_date.groupBy("run_date").agg(
        format_timestamp(window_from).alias("window_from"),
        format_timestamp(window_to).alias("window_to"),
        F.count_if(in_window).alias("fetched"),
        F.ceil(F.count_if(in_window) / PAGE_SIZE).alias("pages"),
        F.count_if(~in_window).alias("missed"),
        total(F.when(~in_window, F.col("sum"))).alias("missed_sum"),
    )


def canonical_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize every order version to canonical JSON for comparisons or checksums."""
    documents = Sources.in_folder(spark, source_dir)["order_docs"].dropDuplicates(
        ["read_seq"]
    )
    json_text = to_spaced_json(documents.drop(*READ_LOG_COLUMNS).schema)
    return documents.select(
        "read_seq", F.col("_id").alias("object_id"), json_text.alias("object_value")
    )


def result_cap(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    limit: int = BATCH_ROWS,
) -> DataFrame:
    """Deterministically select the first `limit` sales facts by key and count the omitted rows."""
    sales = open_model(spark, source_dir, warehouse_dir).sales.select(
        *ORDER_LINE_KEY, "total_sum"
    )
    sales, metrics = materialize_with_metrics(sales, {"facts": F.count("*")})
    omitted_count = max(0, metrics["facts"] - limit)
    limited_sales = (
        top_n_with_ties(sales, ORDER_LINE_KEY, limit) if omitted_count else sales
    )
    return limited_sales.withColumn("rows_cut", F.lit(omitted_count).cast("bigint"))
