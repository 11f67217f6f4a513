"""The declared schema of a configuration document: each setting's name, path and type.

Only the settings that a job requests are parsed. They are read as strings and then converted
individually, so a value of the wrong type does not affect the other settings.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import DataType, DoubleType, StringType

from headwater.functions.json_values import (
    as_boolean,
    as_instant,
    as_integer,
    as_number,
)
from headwater.functions.resources import memory_mb


class Setting(NamedTuple):
    """A setting's JSON path, optional converter, and the data type used to parse it."""

    path: str
    convert: Callable[[Column], Column] | None = None
    kind: DataType = StringType()

    def read(self, parsed: Column) -> Column:
        """Extract the typed value from a parsed struct that includes this setting's path."""
        for key in self.path.split("."):
            parsed = parsed[key]
        return self.convert(parsed) if self.convert else parsed


PIPELINE_SETTINGS = {
    "owner": Setting("owner"),
    "owner_email": Setting("ownerEmail"),
    "project_asset_id": Setting("projectAssetID"),
    "pipeline_asset_id": Setting("pipelineAssetID"),
    "top_cluster_name": Setting("clusterName"),
    "lifecycle": Setting("lifecycle"),
    "health": Setting("health"),
    "priority": Setting("priority"),
    "live": Setting("live", as_boolean),
    "archived": Setting("archived", as_boolean),
    "suspended": Setting("scheduleSuspended", as_boolean),
    "sox": Setting("soxPipeline", as_boolean),
    "restarts_on_error": Setting("restartProcessorsOnError", as_boolean),
    "sla_duration": Setting("slaDuration", as_integer),
    "created_at": Setting("createdDatetime", as_instant),
    "updated_at": Setting("lastUpdatedDatetime", as_instant),
    "asset_id": Setting("assetConfiguration.assetId"),
    "asset_project_id": Setting("assetConfiguration.projectAssetId"),
    "project_name": Setting("assetConfiguration.projectName"),
    "tier": Setting("assetConfiguration.tier"),
    "asset_lifecycle": Setting("assetConfiguration.lifecycle"),
    "environment": Setting("runtimeConfiguration.environment"),
    "cluster_name": Setting("runtimeConfiguration.clusterName"),
    "runtime_engine": Setting("runtimeConfiguration.runtimeEngine"),
    "execution_base": Setting("executionContext.executionBase"),
    "concurrency_policy": Setting("executionContext.concurrencyPolicy"),
    "timezone": Setting("executionContext.schedulerInfo.timezone"),
    "calendar_suspended": Setting(
        "executionContext.schedulerInfo.scheduleSuspended", as_boolean
    ),
    "minute": Setting("executionContext.schedulerInfo.calendar.minute"),
    "hour": Setting("executionContext.schedulerInfo.calendar.hour"),
    "day_of_month": Setting("executionContext.schedulerInfo.calendar.dayOfMonth"),
    "month": Setting("executionContext.schedulerInfo.calendar.month"),
    "day_of_week": Setting("executionContext.schedulerInfo.calendar.dayOfWeek"),
    "email": Setting("pipelineNotificationInfo.email"),
    "error_email": Setting("pipelineNotificationInfo.errorEmail"),
    "collection_name": Setting("collectionConfiguration.collectionName"),
}

# Settings for each element of the document's processor list.
PROCESSOR_LIST = "processorsList"
PROCESSOR_SETTINGS = {
    "processor_name": Setting("processorName"),
    "processor_type": Setting("processorType"),
    "artifact_url": Setting("artifactUrl"),
    "run_order": Setting("order", as_integer),
    "execution_engine": Setting("runtimeConfiguration.executionEngine"),
    "cores": Setting("podContext.requestCores", as_number),
    "memory_mb": Setting("podContext.requestMemory", memory_mb),
    # Accepts only JSON numbers, whereas ``cores`` also accepts numeric strings.
    "numeric_cores": Setting("podContext.requestCores", kind=DoubleType()),
}
