"""A folder of CSV lineage reports, with exactly-once publishing per run."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headwater import workspace
from headwater.sources import filesystem
from headwater.sources.csv_files import CSV_DIALECT, read_in_splits
from headwater.sources.tables import empty_frame

REPORT_SCHEMA = "datamart_table string, intermediate_target string, upstream_dependence string, level bigint"
# The header line of a report file.
REPORT_HEADER = (
    "Datamart Table",
    "Intermediate Target",
    "Upstream Dependence",
    "level",
)


@dataclass(frozen=True)
class ReportFolder:
    """Commits reports in two steps: ``stage`` writes to staging, ``publish`` moves files into place.

    The emptied staging folder is retained as the run's commit record. A run can therefore be
    interrupted at any point and retried with the same ID, and readers never see partial files.
    """

    spark: SparkSession
    path: str

    def is_staged(self, run_id: str) -> bool:
        """Return whether the run's report has been fully staged, even if already published."""
        return bool(
            filesystem.list_successful_attempts(self.spark, self._staging(run_id))
        )

    def stage(
        self, run_id: str, report_df: DataFrame, single_file: bool = True
    ) -> None:
        """Write ``report_df`` to the staging folder, unless the run is already staged.

        Partitions are written in parallel. By default they are then concatenated in order after a
        single header. If ``single_file`` is false, each partition remains a separate file with its
        own header.
        """
        if self.is_staged(run_id):
            return
        attempt = filesystem.new_attempt_folder(self._staging(run_id))
        output_path = f"{attempt}/files"
        writer = report_df.toDF(*REPORT_HEADER).write.options(**CSV_DIALECT)
        if single_file:
            has_native_concat = filesystem.supports_native_concat(
                self.spark, output_path
            )
            parts_path = (
                output_path
                if has_native_concat
                else workspace.new_scratch_path(self.spark, "report-parts")
            )
            writer.option("extension", "tmp").csv(parts_path, header=False)
            filesystem.write_text(
                self.spark, f"{parts_path}/header", ",".join(REPORT_HEADER) + "\n"
            )
            sizes = filesystem.file_sizes(self.spark, f"{parts_path}/part-*")
            non_empty_parts = sorted(
                filter(sizes.get, sizes), key=lambda part: (len(part), part)
            )
            filesystem.concat_files(
                self.spark,
                [f"{parts_path}/header", *non_empty_parts],
                f"{output_path}/all.csv",
            )
        else:
            writer.csv(output_path)
        filesystem.write_success_marker(self.spark, attempt)

    def publish(self, run_id: str) -> None:
        """Move the run's staged files into the report folder, unless already published."""
        attempts = filesystem.list_successful_attempts(
            self.spark, self._staging(run_id)
        )
        if not attempts:
            raise FileNotFoundError(f"run {run_id} has staged no report in {self.path}")
        for file in filesystem.glob(self.spark, f"{attempts[0]}/files/*.csv"):
            name = file.rpartition("/")[2]
            filesystem.rename(self.spark, file, f"{self.path}/report-{run_id}.{name}")

    def read(self, run_id: str = "*") -> DataFrame:
        """Return the published rows of one run, or of all runs."""
        files = filesystem.glob(self.spark, f"{self.path}/report-{run_id}.*.csv")
        if not files:
            return empty_frame(self.spark, REPORT_SCHEMA)
        return read_in_splits(self.spark, files, REPORT_SCHEMA)

    def _staging(self, run_id: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
            raise ValueError(
                f"a run id holds only letters, digits, '_' and '-': {run_id!r}"
            )
        return f"{self.path}/_staging/{run_id}"
