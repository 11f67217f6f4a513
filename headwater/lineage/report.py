"""The lineage job: traverse upstream from each start table and append the report to a CSV folder.

The report has one row for the last edge of every walk. Converging paths produce duplicate rows,
and cycles are followed up to the depth limit. Duplicates are stored as counts during traversal
and expanded only on output.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from headwater.functions.names import TEMPORARY_DATABASES
from headwater.lineage.edges import EDGE_COLUMNS, EDGE_VIEW, extract_start_table_edges
from headwater.operators.graph import Graph
from headwater.operators.rows import distribute_copies, repeat_rows
from headwater.operators.traversal import walk_edges
from headwater.sources.report_folder import ReportFolder

logger = logging.getLogger(__name__)

DEFAULT_DEPTH = 10
_COPY_COUNT_THRESHOLD = 1_000


def count_upstream_walks(
    graph: Graph, start_tables: DataFrame, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Count the ``walks`` for each distinct ``(start_table, via, upstream, level)``.

    Duplicate start tables are counted separately. Level 1 is reported even at depth 0.
    """
    if depth < 0:
        raise ValueError(f"the depth cannot be negative: {depth}")
    walks = walk_edges(graph, start_tables.select("table_name"), max(depth, 1))
    return walks.toDF("start_table", "via", "upstream", "level", "walks")


@dataclass(frozen=True)
class LineageReport:
    """A computed report and its edges, both stored as distinct rows with a ``copies`` count."""

    counted: DataFrame
    graph: Graph

    @classmethod
    def of(
        cls, edges: DataFrame, start_tables: DataFrame, depth: int = DEFAULT_DEPTH
    ) -> Self:
        """Build a report; duplicate ``edges`` multiply rows, and a null upstream ends a walk."""
        graph = Graph.of(edges.groupBy(*EDGE_COLUMNS).agg(count("*").alias("copies")))
        walk_counts = count_upstream_walks(graph, start_tables, depth).toDF(
            "datamart_table",
            "intermediate_target",
            "upstream_dependence",
            "level",
            "copies",
        )
        return cls(walk_counts, graph)

    @cached_property
    def total_rows(self) -> int:
        """The total row count, including duplicates."""
        return self.counted.agg(F.sum("copies")).first()[0] or 0

    def ordered_rows(self) -> DataFrame:
        """Return all rows, globally sorted by start table and level."""
        num_partitions = int(
            self.counted.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sort_columns = [
            "datamart_table",
            "level",
            "intermediate_target",
            "upstream_dependence",
        ]
        return repeat_rows(
            distribute_copies(self.counted, "copies", num_partitions, sort_columns),
            "copies",
        )

    def rows(self) -> DataFrame:
        """Return all rows; only those with high copy counts are shuffled, to reduce skew."""
        parallelism = self.counted.sparkSession.sparkContext.defaultParallelism
        has_few_copies = col("copies") <= _COPY_COUNT_THRESHOLD
        redistributed_rows = distribute_copies(
            self.counted.filter(~has_few_copies), "copies", parallelism
        )
        return repeat_rows(
            self.counted.filter(has_few_copies).unionByName(redistributed_rows),
            "copies",
        )


def write_lineage_report(
    edges: DataFrame,
    start_tables: DataFrame,
    output_folder: str,
    *,
    depth: int = DEFAULT_DEPTH,
    run_id: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Register ``edges`` as the ``final_lineage`` view, append the report and return its rows.

    Pass the scheduler's ``run_id`` to make retries idempotent: each run appends its report only
    once, and a retry returns the rows already written. Without an ID, every call is a new run.
    The report is written as one file regardless of size, unless ``single_file`` is false.
    """
    run_id = run_id or uuid.uuid4().hex
    folder = ReportFolder(edges.sparkSession, output_folder)
    if folder.is_staged(run_id):
        edges.createOrReplaceTempView(EDGE_VIEW)
        folder.publish(run_id)
        return folder.read(run_id)
    report = LineageReport.of(edges, start_tables, depth)
    repeat_rows(report.graph.edges, "copies").toDF(
        *EDGE_COLUMNS
    ).createOrReplaceTempView(EDGE_VIEW)
    logger.info("run %s writes %d rows to %s", run_id, report.total_rows, output_folder)
    folder.stage(run_id, report.ordered_rows(), single_file)
    folder.publish(run_id)
    return report.rows()


def run_lineage_job(
    runs: DataFrame,
    start_tables: DataFrame,
    output_folder: str,
    *,
    depth: int = DEFAULT_DEPTH,
    excluded: Sequence[str] = TEMPORARY_DATABASES,
    run_id: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Extract start table edges from run metadata and pass them to ``write_lineage_report``.

    Only start tables have outgoing edges here, so traversal continues only through start tables.
    """
    edges = extract_start_table_edges(runs, start_tables, excluded)
    return write_lineage_report(
        edges,
        start_tables,
        output_folder,
        depth=depth,
        run_id=run_id,
        single_file=single_file,
    )
