"""Check pipeline runs against their configurations and allocate run costs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from headwater.configs.documents import (
    get_latest_settings,
    extract_settings,
    sum_processor_setting,
)
from headwater.configs.schedules import get_active_calendars, explode_fire_times
from headwater.functions.times import micros_between
from headwater.lineage.reach import compute_min_levels
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.lineage.runs import get_pipeline_accesses, get_table_writers
from headwater.operators.checkpoints import checkpoint
from headwater.operators.graph import Graph
from headwater.operators.sequences import as_of_join
from headwater.operators.skew import lookup_join, salted_join

_INACTIVE_CONDITION = "archived IS TRUE OR suspended IS TRUE"


def join_settings_as_of_run(
    runs: DataFrame, fetches: DataFrame, *settings: str
) -> DataFrame:
    """Join each run to the settings of the latest document fetched at or before its start time."""
    distinct_runs = runs.select("run_id", "pipeline_name", "started_at").distinct()
    settings_history = extract_settings(fetches, *settings).distinct()
    matched = as_of_join(
        distinct_runs,
        settings_history,
        "pipeline_name",
        "started_at",
        "fetched_at",
        inclusive=True,
    )
    return matched.select(
        *distinct_runs.columns, *(f"match.{name}" for name in ("fetch_id", *settings))
    )


def find_run_mismatches(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find pipelines that have no config document, are active but never ran, or ran while inactive."""
    run_stats = (
        runs.filter("pipeline_name IS NOT NULL")
        .groupBy("pipeline_name")
        .agg(
            count_distinct("run_id").alias("runs"),
            F.max("started_at").alias("last_run_at"),
        )
    )
    latest_settings = get_latest_settings(
        fetches, "live", "archived", "suspended", "updated_at"
    )
    is_inactive = expr(_INACTIVE_CONDITION)
    problem = (
        when(isnull("fetch_id"), "NO_DOCUMENT")
        .when(col("live") & ~is_inactive & isnull("runs"), "NEVER_RAN")
        .when(is_inactive & (col("last_run_at") > col("updated_at")), "RAN_WHILE_OFF")
    )
    return (
        run_stats.join(latest_settings, "pipeline_name", "full")
        .select("pipeline_name", problem.alias("problem"), "runs", "last_run_at")
        .filter("problem IS NOT NULL")
        .fillna(0, ["runs"])
    )


def abandoned_inputs(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find tables that are read by active pipelines but written only by inactive ones.

    A pipeline without a config document counts as neither active nor inactive.
    """
    latest_settings = get_latest_settings(fetches, "live", "archived", "suspended")
    is_inactive = expr(_INACTIVE_CONDITION)
    is_write = col("writes")
    return (
        lookup_join(
            get_pipeline_accesses(runs), latest_settings, ["pipeline_name"], "left"
        )
        .groupBy("table_name")
        .agg(
            count_if(~is_write & col("live") & ~is_inactive).alias("active_readers"),
            count_if(is_write).alias("writers"),
            F.min(when(is_write, col("pipeline_name"))).alias("first_writer"),
            bool_and(when(is_write, is_inactive)).alias("abandoned"),
        )
        .filter("abandoned AND active_readers > 0")
        .drop("abandoned")
    )


def missed_firings(
    runs: DataFrame,
    fetches: DataFrame,
    start: datetime,
    end: datetime,
    grace_period: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find scheduled fire times in ``[start, end)`` with no run starting within ``grace_period``.

    Fire times before a document's last update are excluded, as another schedule may have applied.
    """
    scheduled_runs = (
        explode_fire_times(get_active_calendars(fetches, "updated_at"), start, end)
        .filter("updated_at IS NULL OR fires_at >= updated_at")
        .select("pipeline_name", "fires_at")
    )
    candidate_runs = runs.filter(col("started_at") >= start)
    run_starts = candidate_runs.select("pipeline_name", "started_at").distinct()
    matched = as_of_join(
        scheduled_runs,
        run_starts,
        "pipeline_name",
        "fires_at",
        "started_at",
        inclusive=True,
        forward=True,
    ).selectExpr("pipeline_name", "fires_at", "match.started_at AS next_run_at")
    is_late = (
        micros_between("fires_at", "next_run_at")
        >= grace_period // timedelta.resolution
    )
    return matched.filter(isnull("next_run_at") | is_late)


def compute_chargeback(
    edges: DataFrame,
    start_tables: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Allocate each pipeline's cost evenly across its downstream start tables.

    Cost is the run count times the requested cores. A pipeline with no downstream start table is
    charged to a null ``start_table``, so the total cost is preserved.
    """
    run_counts = runs.groupBy("pipeline_name").agg(
        count_distinct("run_id").alias("runs")
    )
    cost = (col("runs") * sum_processor_setting("numeric_cores")).alias("cost")
    latest_settings = get_latest_settings(fetches, processors=["numeric_cores"])
    costs = latest_settings.join(run_counts, "pipeline_name").select(
        "pipeline_name", cost
    )
    reachable_tables = compute_min_levels(
        Graph.of(edges), start_tables, depth
    ).selectExpr("origin AS start_table", "node AS table_name")
    upstream_writers = salted_join(
        reachable_tables, get_table_writers(runs), ["table_name"]
    )
    pipeline_start_tables = checkpoint(
        upstream_writers.select("pipeline_name", "start_table").distinct()
    )
    costs_with_counts = costs.join(
        pipeline_start_tables.groupBy("pipeline_name").count(), "pipeline_name", "left"
    )
    allocations = lookup_join(
        pipeline_start_tables, costs_with_counts, ["pipeline_name"]
    )
    return (
        allocations.unionByName(
            costs_with_counts.filter("count IS NULL"), allowMissingColumns=True
        )
        .groupBy("start_table")
        .agg(
            count("*").alias("pipelines"),
            expr("sum(cost / coalesce(count, 1)) AS core_runs"),
        )
    )
