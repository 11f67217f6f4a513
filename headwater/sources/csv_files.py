"""CSV dialect and I/O helpers for edge lists and reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from headwater.operators.checkpoints import checkpoint
from headwater.sources.schemas import SCHEMAS

# RFC 4180 quoting with whitespace preserved: names are matched exactly, so I/O must be lossless.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def write_edge_csv(edge_export: DataFrame, path: str) -> None:
    """Write an edge list as CSV files with a ``tgt,src`` header. ``path`` must not exist."""
    edge_export.select("tgt", "src").write.options(**CSV_DIALECT).csv(path)


def read_edge_csv(
    spark: SparkSession, path: str, line_breaks_in_names: bool = True
) -> DataFrame:
    """Read CSV files with a ``tgt,src`` header as ``(table_name, upstream_table_name)``.

    All rows are kept and empty strings become null. Any other header is an error, since swapped
    columns would silently reverse the lineage. Spark reads each multiline CSV file in one task, so
    pass ``line_breaks_in_names=False`` for very large files if no table name contains a line break.
    """
    return (
        spark.read.schema(SCHEMAS["edge_export"])
        .options(**CSV_DIALECT)
        .csv(path, multiLine=line_breaks_in_names, enforceSchema=False)
        .toDF("table_name", "upstream_table_name")
    )


def read_in_splits(spark: SparkSession, files: list[str], schema: str) -> DataFrame:
    """Read files written with ``CSV_DIALECT``, splitting large files across tasks.

    Spark can split a CSV file only if each line is a record, so an initial scan finds files with
    multiline values and their records are reassembled. Empty strings stay distinct from null.
    """
    file_path = col("_metadata.file_path")
    lines = spark.read.text(files, lineSep="\n").select(
        "value",
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("split"),
        _has_unpaired_quote(col("value")).alias("unpaired"),
    )
    multiline_files = [
        row.file for row in lines.filter("unpaired").select("file").distinct().collect()
    ]
    # Use a non-empty null marker to distinguish "" from a missing value.
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    df = reader.csv(files, multiLine=False, nullValue="\0", lineSep="\n")
    if not multiline_files:
        return df
    records = _reassemble_records(lines.filter(col("file").isin(multiline_files)))
    multiline_df = records.select(_parse_record(col("value")).alias("values")).select(
        [
            get("values", index).try_cast(field.dataType)
            for index, field in enumerate(df.schema)
        ]
    )
    return df.filter(~file_path.isin(multiline_files)).union(multiline_df)


def _has_unpaired_quote(line: Column) -> Column:
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Drop the header of each ``file`` and reassemble multiline records.

    A multiline record has an unpaired quote on its first and last lines, so a running count of
    such lines identifies which multiline record, if any, a line belongs to. The count is computed
    within each split and offset by the totals of the preceding splits.
    """
    # Checkpoint because two scans of a file may use different split boundaries.
    lines = checkpoint(lines.withColumn("line", monotonically_increasing_id()))
    file_window = Window.partitionBy("file").orderBy("split")
    split_window = Window.partitionBy("file", "split").orderBy("line")
    split_stats = (
        lines.groupBy("file", "split")
        .agg(count_if("unpaired").alias("own"), F.min("line").alias("first_line"))
        .withColumn("earlier", F.sum("own").over(file_window) - col("own"))
    )
    lines_with_counts = (
        lines.join(split_stats, ["file", "split"])
        .withColumn("seen", col("earlier") + count_if("unpaired").over(split_window))
        .filter("split > 0 OR line > first_line")
    )
    is_fragment = expr("unpaired OR seen % 2 = 1")
    sorted_fragments = sort_array(collect_list(struct("split", "line", "value")))[
        "value"
    ]
    multiline_records = (
        lines_with_counts.filter(is_fragment)
        .groupBy("file", expr("(seen + 1) div 2"))
        .agg(array_join(sorted_fragments, "\n").alias("value"))
    )
    return (
        lines_with_counts.filter(~is_fragment)
        .select("value")
        .union(multiline_records.select("value"))
    )


def _parse_record(record: Column) -> Column:
    """Parse a CSV record into a string array. Avoids ``from_csv``, which truncates at U+FFFF."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).when(field != "", field)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1),
        parse_field,
    )
