"""Checkpoints of pipeline stage outputs, so that an interrupted run can resume."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headwater.sources import filesystem


@dataclass(frozen=True)
class StageTables:
    """The checkpoint directory of one run, with a Parquet table for each completed stage."""

    spark: SparkSession
    folder: str

    def is_started(self) -> bool:
        """Return whether a run has claimed the directory."""
        return filesystem.exists(self.spark, self._claim_file)

    def claim(self, settings: Mapping[str, object]) -> None:
        """Record or validate ``settings`` so that a different run cannot reuse these tables."""
        settings_json = json.dumps(settings, sort_keys=True)
        if not self.is_started():
            filesystem.write_text(self.spark, self._claim_file, settings_json)
        elif (
            saved_json := filesystem.read_text(self.spark, self._claim_file)
        ) != settings_json:
            raise ValueError(f"{self.folder} belongs to another run: {saved_json}")

    def finished(self, stage: str) -> DataFrame | None:
        """Return the stage's table, or None if no write attempt has succeeded."""
        attempts = filesystem.list_successful_attempts(
            self.spark, f"{self.folder}/{stage}"
        )
        return self.spark.read.parquet(attempts[0]) if attempts else None

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's table, computing and writing it only if no attempt has succeeded."""
        if (checkpoint_df := self.finished(stage)) is not None:
            return checkpoint_df
        df = compute()
        attempt_path = filesystem.new_attempt_folder(f"{self.folder}/{stage}")
        filesystem.with_success_marker(df.write).parquet(attempt_path)
        return self.spark.read.schema(df.schema).parquet(attempt_path)

    @property
    def _claim_file(self) -> str:
        return f"{self.folder}/run.json"
