"""Extract table names from run metadata.

Every job parses a run's JSON references into table names in the scan stage, so only the names
are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
)

from headwater.functions.names import dataset_name, distinct_names
from headwater.operators.rows import with_columns_evaluated_once

# Run metadata columns that hold arrays of dataset references.
OBSERVED_OUTPUTS = "pipelineobservedlineageoutputs"
OBSERVED_INPUTS = "pipelineobservedlineageinputs"
DECLARED = "pipelinedeclaredlineageoutputs"


def first_output_name() -> Column:
    """Return the name of a run's first observed output, used as its lineage target table."""
    return dataset_name(get(OBSERVED_OUTPUTS, 0))


def extract_names(references_column: str) -> Column:
    """Map an array of references to names, preserving order; unnamed references become null."""
    return transform(references_column, dataset_name)


def extract_distinct_tables(references_column: str) -> Column:
    """Return the distinct table names in an array of references."""
    return distinct_names(extract_names(references_column))


def is_complete(names_column: str) -> Column:
    """Check that an array from ``extract_names`` is non-empty and contains no nulls."""
    return ((size(names_column) > 0) & forall(names_column, isnotnull)).eqNullSafe(True)


def parse_runs(runs: DataFrame, *keep_columns: str, **parsed: Column) -> DataFrame:
    """Select ``keep_columns`` and the ``parsed`` expressions, evaluating each only once."""
    return with_columns_evaluated_once(runs, **parsed).select(*keep_columns, *parsed)


def parse_distinct_runs(
    runs: DataFrame, *keep_columns: str, **parsed: Column
) -> DataFrame:
    """Like ``parse_runs``, but include ``run_id`` and deduplicate runs ingested more than once."""
    return parse_runs(runs, "run_id", *keep_columns, **parsed).distinct()


def explode_table_references(
    runs: DataFrame, references_column: str, *keep_columns: str
) -> DataFrame:
    """Explode each row into one row per distinct ``table_name`` in ``references_column``."""
    return runs.select(
        *keep_columns,
        explode(extract_distinct_tables(references_column)).alias("table_name")
    )


def tag_table_names(names: Column | str, **tags: Column) -> Column:
    """Convert an array of names to structs of ``table_name`` and the given constant fields."""
    fields = [tag.alias(field) for field, tag in tags.items()]
    return transform(names, lambda name: struct(name.alias("table_name"), *fields))


def get_pipeline_accesses(runs: DataFrame) -> DataFrame:
    """Return distinct ``(pipeline_name, table_name, writes)`` rows; reads have ``writes`` false."""
    accesses = concat(
        tag_table_names(extract_distinct_tables(OBSERVED_INPUTS), writes=lit(False)),
        tag_table_names(extract_distinct_tables(OBSERVED_OUTPUTS), writes=lit(True)),
    )
    pipeline_runs = runs.filter("pipeline_name IS NOT NULL")
    return pipeline_runs.select("pipeline_name", inline(accesses)).distinct()


def get_table_writers(runs: DataFrame) -> DataFrame:
    """Return each distinct ``(pipeline_name, table_name)`` where the pipeline writes the table."""
    return explode_table_references(
        runs.filter("pipeline_name IS NOT NULL"), OBSERVED_OUTPUTS, "pipeline_name"
    ).distinct()
