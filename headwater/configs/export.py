"""Export each listed pipeline's configuration document to ``<project>/<pipeline>.json``.

Files are written on the executors. Folders prefixed with ``_`` hold the job's own metadata.
"""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    desc,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from headwater import workspace
from headwater.configs.audits import validate_fetches, get_rejected_responses
from headwater.configs.documents import (
    get_latest_fetch_ids,
    usable_fetches,
    with_bodies,
)
from headwater.configs.listings import get_project_pipelines
from headwater.configs.responses import (
    DEFAULT_ENVIRONMENT,
    DEFAULT_ORGANISATION,
    CrawlResponses,
)
from headwater.configs.settings import PIPELINE_SETTINGS
from headwater.functions import json_values
from headwater.functions.json_layout import indent
from headwater.operators.checkpoints import checkpoint
from headwater.operators.rows import with_columns_evaluated_once
from headwater.operators.skew import lookup_join
from headwater.sources import document_files
from headwater.sources.batch_tables import BatchFolders

_FILE_KEY = ("project_name", "pipeline_name")
_CRAWL_ORDER = ("started_at", "crawl_id")
_REQUEST_KEY = ["crawl_id", "pipeline_name"]
_MANIFEST_SCHEMA = """
    project_name string, pipeline_name string, file string, crawl_id bigint, fetch_id bigint"""


def save_documents(documents: DataFrame, folder: str, *path_columns: str) -> DataFrame:
    """Write each ``body`` as indented JSON to the path built from ``path_columns``.

    Returns the rows with their ``content`` and output ``file``. The write is lazy: materialize the
    result to create the files.
    """
    contents = documents.withColumnRenamed("body", "content")
    return document_files.write_files_by_name(contents, folder, path_columns, indent)


def verify_saved_documents(written_files: DataFrame, folder: str) -> DataFrame:
    """Keep the rows whose ``file`` contains a valid document, and add its ``last_updated``."""
    path = PIPELINE_SETTINGS["updated_at"].path
    document = json_values.parse(col("content"), json_values.build_string_schema(path))
    return (
        with_columns_evaluated_once(
            document_files.read_file_contents(written_files, folder), document=document
        )
        .filter("document IS NOT NULL")
        .select(*written_files.columns, col("document")[path].alias("last_updated"))
    )


def read_as_fetches(spark: SparkSession, folder: str, crawl_id: int = 0) -> DataFrame:
    """Read ``<project>/<pipeline>.json`` files from any producer as ``config_fetches`` rows.

    This lets any document job run on an export, and two exports be compared like two crawls.
    """
    files = document_files.read_json_texts(spark, folder, len(_FILE_KEY))
    return files.select(
        xxhash64(lit(crawl_id), "names").alias("fetch_id"),
        lit(crawl_id).cast("bigint").alias("crawl_id"),
        *(col("names")[index].alias(name) for index, name in enumerate(_FILE_KEY)),
        *(col("modified_at").alias(name) for name in ("fetched_at", "landed_at")),
        lit(HTTPStatus.OK.value).alias("http_status"),
        col("content").alias("body"),
    )


def get_latest_crawl_id(crawls: DataFrame) -> int | None:
    """Return the id of the most recently started crawl, or None if there are no crawls."""
    latest_crawl = crawls.orderBy(*map(desc, _CRAWL_ORDER)).select("crawl_id").first()
    return latest_crawl and latest_crawl.crawl_id


def get_exportable_fetches(
    responses: CrawlResponses, valid_fetches: DataFrame, *scope: str
) -> DataFrame:
    """Return the latest valid fetch, with its body, for each crawl and listed file.

    ``scope`` is the organisation and environment to filter by.
    """
    latest_fetches = lookup_join(
        _get_listed_files(responses, *scope),
        get_latest_fetch_ids(valid_fetches, _REQUEST_KEY),
        _REQUEST_KEY,
    )
    documents = with_bodies(latest_fetches, responses.config_fetches)
    return documents.select(*_FILE_KEY, "fetch_id", "body", "crawl_id")


def export_crawl(
    responses: CrawlResponses,
    crawl_id: int | None,
    output_folder: str,
    *,
    organisation: str = DEFAULT_ORGANISATION,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Export one crawl's documents and return one row per file.

    Nothing is exported if ``crawl_id`` is None. Failed and unparseable responses are written to
    ``_rejected`` and do not fail the job.
    """
    responses = responses.of_crawls([crawl_id])
    validated_fetches = validate_fetches(responses.config_fetches)
    if crawl_id is not None:
        rejected = get_rejected_responses(responses, validated_fetches)
        rejected_path = f"{output_folder}/_rejected"
        BatchFolders(
            rejected.sparkSession, rejected_path, rejected.schema.toDDL()
        ).append(rejected, crawl_id)
    exportable_fetches = get_exportable_fetches(
        responses, validated_fetches.filter("reason IS NULL"), organisation, environment
    )
    saved = save_documents(exportable_fetches, output_folder, *_FILE_KEY)
    path = document_files.json_path(*_FILE_KEY).alias("path")
    return checkpoint(saved.select(*_FILE_KEY, "fetch_id", path, "content"))


def find_stale_files(
    crawls: DataFrame,
    responses: CrawlResponses,
    organisation: str = DEFAULT_ORGANISATION,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Find stale files: those that an earlier crawl exports but the latest crawl does not.

    The ``reason`` is NO_DOCUMENT if the latest crawl still lists the file, MOVED if it lists the
    pipeline under another project name, and otherwise UNLISTED.
    """
    successful_requests = (
        usable_fetches(responses.config_fetches)
        .selectExpr(*_REQUEST_KEY, "true served")
        .distinct()
    )
    listed_files = checkpoint(_get_listed_files(responses, organisation, environment))
    is_latest = col("crawl_id") == lit(get_latest_crawl_id(crawls))
    last_successful_crawl = F.max(when(col("served"), struct(*_CRAWL_ORDER)))
    stale_files = (
        lookup_join(
            listed_files.join(crawls, "crawl_id"),
            successful_requests,
            _REQUEST_KEY,
            "left",
        )
        .groupBy(*_FILE_KEY)
        .agg(
            last_successful_crawl["crawl_id"].alias("crawl_id"),
            bool_or(is_latest).alias("listed_here"),
        )
        .filter(~is_latest)
    )
    current_pipelines = (
        listed_files.filter(is_latest)
        .selectExpr("pipeline_name", "true AS listed")
        .distinct()
    )
    reason = when(col("listed_here"), "NO_DOCUMENT").when(col("listed"), "MOVED")
    return lookup_join(
        stale_files, current_pipelines, ["pipeline_name"], "left"
    ).select(*_FILE_KEY, "crawl_id", reason.otherwise("UNLISTED").alias("reason"))


class IncrementalExport:
    """An export folder updated incrementally from ``crawls``, which may finish out of order.

    A crawl overwrites its files unless a later crawl has already exported them, and never deletes
    any. It is committed once its manifest is written, which happens after its last file, so an
    interrupted job can safely be rerun.
    """

    def __init__(
        self,
        crawls: DataFrame,
        folder: str,
        organisation: str = DEFAULT_ORGANISATION,
        environment: str = DEFAULT_ENVIRONMENT,
    ) -> None:
        self._spark = crawls.sparkSession
        self._order = [row.crawl_id for row in crawls.orderBy(*_CRAWL_ORDER).collect()]
        self._folder = folder
        self._scope = (organisation, environment)
        self._manifest = BatchFolders(
            self._spark, f"{folder}/_manifest", _MANIFEST_SCHEMA
        )

    def pending_crawls(self) -> list[int]:
        """Return the ids of the crawls not yet exported, ordered by start time."""
        exported_ids = self._manifest.batches()
        return [crawl_id for crawl_id in self._order if crawl_id not in exported_ids]

    def refresh(self, responses: CrawlResponses, crawl_ids: list[int]) -> None:
        """Export the given crawls sequentially, reading the responses only once."""
        if not crawl_ids:
            return
        responses = responses.of_crawls(crawl_ids)
        exportable_fetches = get_exportable_fetches(
            responses, usable_fetches(responses.config_fetches), *self._scope
        )
        staging_path = workspace.new_scratch_path(self._spark, "deliveries")
        exportable_fetches.write.partitionBy("crawl_id").parquet(staging_path)
        staged_fetches = self._spark.read.schema(exportable_fetches.schema).parquet(
            staging_path
        )
        for crawl_id in crawl_ids:
            documents = staged_fetches.filter(col("crawl_id") == crawl_id)
            newer_manifests = self._manifest.read(
                self._order[self._order.index(crawl_id) + 1 :]
            )
            newer_files = newer_manifests.select(*_FILE_KEY, "file").distinct()
            documents_to_write = documents.join(newer_files, list(_FILE_KEY), "anti")
            saved = save_documents(documents_to_write, self._folder, *_FILE_KEY).drop(
                "content"
            )
            superseded = documents.drop("body").join(newer_files, list(_FILE_KEY))
            self._manifest.append(saved.unionByName(superseded), crawl_id)

    def read(self) -> DataFrame:
        """Return each file's latest crawl and fetch ids, number of ``writes`` and update time."""
        crawl_position = array_position(
            lit(self._order).cast("array<bigint>"), col("crawl_id")
        )
        file_stats = (
            self._manifest.read()
            .groupBy("file", *_FILE_KEY)
            .agg(
                max_by("crawl_id", crawl_position).alias("crawl_id"),
                max_by("fetch_id", crawl_position).alias("fetch_id"),
                count("*").alias("writes"),
            )
        )
        return verify_saved_documents(file_stats, self._folder).drop("file")


def _get_listed_files(
    responses: CrawlResponses, organisation: str, environment: str
) -> DataFrame:
    project_pipelines = get_project_pipelines(
        responses.project_listings, responses.listing_pages, organisation, environment
    )
    return project_pipelines.select("crawl_id", *_FILE_KEY).distinct()
