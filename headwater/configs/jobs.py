"""The manually maintained catalog of jobs, their entities and each entity's pipelines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from headwater.configs.changes import count_changes
from headwater.configs.documents import (
    get_latest_settings,
    get_latest_fetch_ids,
    usable_fetches,
    with_bodies,
)
from headwater.configs.export import verify_saved_documents, save_documents
from headwater.operators.checkpoints import checkpoint
from headwater.operators.skew import lookup_join, salted_join
from headwater.sources.document_files import json_path
from headwater.sources.tables import write_table

_MEMBER_KEY = ["job", "entity", "pipeline_name"]


def explode_catalog(job_catalog: DataFrame) -> DataFrame:
    """Explode the catalog to ``(job, entity, pipeline_name)`` rows; empty arrays yield nulls."""
    entities = job_catalog.select("job", inline_outer("entities"))
    return entities.select(
        "job", "entity", explode_outer("pipelines").alias("pipeline_name")
    )


def get_catalog_members(job_catalog: DataFrame) -> DataFrame:
    """Return the distinct catalog entries that have both an entity and a pipeline."""
    return explode_catalog(job_catalog).dropna().distinct()


def flatten_hierarchy(job_catalog: DataFrame) -> DataFrame:
    """Count each catalog entry's occurrences and the distinct jobs that reference its pipeline."""
    entry_counts = (
        explode_catalog(job_catalog)
        .groupBy(_MEMBER_KEY)
        .agg(count("*").alias("mentions"))
    )
    job_counts = entry_counts.groupBy("pipeline_name").agg(
        count_distinct("job").alias("job_count")
    )
    joined = lookup_join(entry_counts, job_counts, ["pipeline_name"], "left")
    return joined.select(*entry_counts.columns, "job_count").fillna(0, ["job_count"])


def clean_catalog(job_catalog: DataFrame) -> DataFrame:
    """Merge the catalog into one sorted record per job, dropping duplicates and empty entities.

    Each job must fit in a single output row. Entries are deduplicated before they are collected
    into arrays, so no task holds more data for a job than that row.
    """
    pipeline_name = when(isnotnull("entity"), col("pipeline_name"))
    entity = when(size("pipelines") > 0, struct("entity", "pipelines"))
    return (
        explode_catalog(job_catalog)
        .distinct()
        .groupBy("job", "entity")
        .agg(sort_array(collect_list(pipeline_name)).alias("pipelines"))
        .groupBy("job")
        .agg(sort_array(collect_list(entity)).alias("entities"))
    )


def catalog_to_json(cleaned_catalog: DataFrame) -> DataFrame:
    """Serialize each ``clean_catalog`` record to JSON, with distinct entity and member counts."""
    return cleaned_catalog.selectExpr(
        "job",
        "to_json(entities) AS entities_json",
        "bigint(size(entities)) AS entity_count",
        "bigint(size(array_distinct(flatten(entities.pipelines)))) AS member_count",
    )


def summarize_job_changes(job_catalog: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return configuration change counts and the latest change time per job and entity."""
    return (
        lookup_join(
            get_catalog_members(job_catalog),
            count_changes(fetches),
            ["pipeline_name"],
            "left",
        )
        .groupBy("job", "entity")
        .agg(
            count("*").alias("members"),
            count("changes").alias("documented"),
            count("last_change_at").alias("changed"),
            coalesce(F.sum("changes"), lit(0)).alias("changes"),
            F.max("last_change_at").alias("last_change_at"),
        )
    )


def refresh_catalog(
    job_catalog: DataFrame, fetches: DataFrame, output_folder: str
) -> DataFrame:
    """Reconcile the catalog with the collection named in each pipeline's latest document.

    A pipeline is KEPT or ADDED under every job that has its collection as an entity. Elsewhere it
    is REMOVED, or UNVERIFIED if it has no document. The refreshed membership and the corrections
    are written to the new tables ``members`` and ``changes``.
    """
    catalog_entries = checkpoint(
        explode_catalog(job_catalog).filter("entity IS NOT NULL").distinct()
    )
    documents = checkpoint(get_latest_settings(fetches, "collection_name"))
    pipeline_entities = documents.selectExpr(
        "collection_name AS entity", "pipeline_name"
    ).dropna()
    expected_members = salted_join(
        catalog_entries.select("job", "entity").distinct(),
        pipeline_entities,
        ["entity"],
    )
    listed_members = catalog_entries.dropna().withColumn("listed", lit(True))
    candidates = listed_members.join(expected_members, _MEMBER_KEY, "full")
    action = (
        when(isnull("listed"), "ADDED")
        .when(isnull("fetch_id"), "UNVERIFIED")
        .when(col("collection_name") == col("entity"), "KEPT")
        .otherwise("REMOVED")
    )
    joined = lookup_join(candidates, documents, ["pipeline_name"], "left")
    reconciled = checkpoint(
        joined.select(*_MEMBER_KEY, action.alias("action"), "collection_name")
    )
    write_table(reconciled.filter("action <> 'REMOVED'"), f"{output_folder}/members")
    write_table(
        reconciled.filter("action IN ('ADDED', 'REMOVED')"), f"{output_folder}/changes"
    )
    return reconciled


def export_by_job(
    job_catalog: DataFrame, fetches: DataFrame, output_folder: str
) -> DataFrame:
    """Export each member's latest document to ``<job>/<entity>/<pipeline>.json``.

    Returns all members. ``saved`` is true if this run wrote the file and could read it back.
    """
    members = checkpoint(get_catalog_members(job_catalog))
    join_keys = ["pipeline_name"]
    latest_fetches = lookup_join(
        members, get_latest_fetch_ids(usable_fetches(fetches), join_keys), join_keys
    )
    files = save_documents(
        with_bodies(latest_fetches, fetches), output_folder, *_MEMBER_KEY
    )
    written_files = checkpoint(files.select(*_MEMBER_KEY, "fetch_id", "file"))
    is_saved = isnotnull("file")
    return members.join(
        verify_saved_documents(written_files, output_folder), _MEMBER_KEY, "left"
    ).select(
        *_MEMBER_KEY,
        is_saved.alias("saved"),
        "fetch_id",
        when(is_saved, json_path(*_MEMBER_KEY)).alias("path"),
        "last_updated",
    )
