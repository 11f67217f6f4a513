"""Build the dataset catalog and resolve dataset aliases from run metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    lit,
)

from headwater.functions import json_values
from headwater.functions.names import DATASET_REFERENCE_SCHEMA, database_of
from headwater.lineage.runs import (
    DECLARED,
    OBSERVED_INPUTS,
    OBSERVED_OUTPUTS,
    parse_distinct_runs,
    extract_distinct_tables,
    tag_table_names,
)
from headwater.operators import components
from headwater.operators.checkpoints import checkpoint
from headwater.operators.rows import with_columns_evaluated_once
from headwater.operators.skew import lookup_join

_RUN_COUNT_COLUMNS = {
    "read_runs": OBSERVED_INPUTS,
    "write_runs": OBSERVED_OUTPUTS,
    "declared_runs": DECLARED,
}


def build_dataset_catalog(runs: DataFrame) -> DataFrame:
    """Return the database, GUID count, type, run counts and last seen time per dataset name."""
    dataset_metadata = (
        _parse_distinct_references(runs)
        .groupBy("table_name")
        .agg(
            database_of("table_name").alias("database_name"),
            count_distinct("guid").alias("guids"),
            F.min("type").alias("dataset_type"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # A second scan is cheaper than shuffling full references when deduplicating runs.
    name_arrays = {
        count_column: extract_distinct_tables(references_column)
        for count_column, references_column in _RUN_COUNT_COLUMNS.items()
    }
    run_counts = (
        parse_distinct_runs(runs, **name_arrays)
        .select(
            inline(
                concat(
                    *(
                        tag_table_names(name, counter=lit(name))
                        for name in _RUN_COUNT_COLUMNS
                    )
                )
            )
        )
        .groupBy("table_name")
        .agg(
            *(
                count_if(col("counter") == name).alias(name)
                for name in _RUN_COUNT_COLUMNS
            )
        )
    )
    return dataset_metadata.join(run_counts, "table_name").select(
        "table_name",
        "database_name",
        "guids",
        "dataset_type",
        *_RUN_COUNT_COLUMNS,
        "last_seen"
    )


def group_dataset_aliases(runs: DataFrame) -> DataFrame:
    """Group dataset names that match case-insensitively or share a GUID."""
    match_keys_expr = (
        "posexplode(array(lower(table_name), nullif(guid, ''))) AS (kind, trait)"
    )
    match_keys = checkpoint(
        _parse_distinct_references(runs)
        .selectExpr("table_name", match_keys_expr)
        .filter("trait IS NOT NULL")
    )
    # Link names that share a match key to one representative to avoid generating all pairs.
    representatives = match_keys.groupBy("kind", "trait").agg(
        F.min("table_name").alias("anchor")
    )
    alias_edges = lookup_join(match_keys, representatives, ["kind", "trait"]).filter(
        "table_name <> anchor"
    )
    members = components.connected_components(
        alias_edges.select("table_name", "anchor")
    )
    return components.with_component_totals(members).selectExpr(
        "node AS table_name", "name AS group_name", "size AS spellings"
    )


def _parse_distinct_references(runs: DataFrame) -> DataFrame:
    """Parse each distinct reference once and return the named ones with their ``last_seen``."""
    json_references = flatten(array_compact(array(*_RUN_COUNT_COLUMNS.values())))
    distinct_references = (
        runs.select(explode(json_references).alias("text"), "started_at")
        .groupBy("text")
        .agg(F.max("started_at").alias("last_seen"))
    )
    return (
        with_columns_evaluated_once(
            distinct_references,
            parsed=json_values.parse(col("text"), DATASET_REFERENCE_SCHEMA),
        )
        .selectExpr(
            "parsed.qualifiedName AS table_name",
            "parsed.guid",
            "parsed.type",
            "last_seen",
        )
        .filter("table_name IS NOT NULL")
    )
