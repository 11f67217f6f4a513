"""Extract the main text of web pages using templates inferred from each host's pages."""

from collections.abc import Iterator
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    length,
    lower,
    regexp_extract,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from headwater.llm.corpus import prepare_join_keys, stored, sanitize_text
from headwater.llm.html_pages import Page
from headwater.llm.html_templates import (
    TEMPLATE_SCHEMA,
    TOKEN_SCHEMA,
    Template,
    TokenStats,
    extract_page_tokens,
)
from headwater.llm.tasks import map_slices, sliced_udf
from headwater.operators.checkpoints import checkpoint, measure
from headwater.operators.rows import union_all
from headwater.operators.skew import lookup_join

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)
_SECTION_TYPE = "array<struct<pages: bigint, token: bigint>>"
_TEMPLATES_TYPE = f"array<struct<{TEMPLATE_SCHEMA}>>"
_SECTION_KEY = ["host", "part"]


def infer_host_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Infer a ``template``, where one exists, for each ``host`` and each ``section`` within it.

    A token is included if it occurs on at least ``min_pages`` pages and ``min_share`` of its host's
    pages. Occurrence vectors are aggregated per token as sums of hashes, so a host's pages never
    need to share a partition. The tokens grouped together number at most ``1 / min_share`` times
    those of an average page.

    Pages with elements below that share are grouped into sections by their most frequent such
    element. Each section is processed recursively like a host, until no element that occurs on
    ``min_pages`` pages is excluded; each has less than ``min_share`` of its parent's pages.
    ``section`` is the path of elements leading to it (empty for a whole host), and ``outer`` holds
    the ancestor templates.
    """
    section_pages = _get_pages_with_host(pages).withColumn("section", _root_section())
    levels = []
    while True:
        tokens = _aggregate_tokens(section_pages, min_pages)
        is_frequent = col("pages") >= min_share * col("part_pages")
        levels.append(
            checkpoint(
                _with_outer_templates(
                    _infer_templates(tokens.where(is_frequent)), levels
                )
            )
        )
        rare_elements = tokens.where(~is_frequent).where(
            "tag <> '' AND pages < part_pages"
        )
        subsection = array_append("section", struct("pages", "token")).alias("section")
        sections = measure(rare_elements.select("host", subsection))
        if not sections.rows:
            return union_all(levels)
        section_pages = _assign_subsections(section_pages, sections.frame)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every row, including duplicates.

    The text is the article's blocks in page order, joined by two newlines, with character
    references decoded and whitespace collapsed. By default, ``templates`` is inferred from
    ``pages``.

    A page with a null URL or no host template is extracted using only its own markup. Ties in slot
    weight resolve to the first slot. Null or empty HTML produces empty text, long pages are not
    truncated, and empty input returns no rows.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array, template_chains: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(html.as_py(), chain.as_py() or [{}])
            for html, chain in zip(htmls, template_chains)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    templates = infer_host_templates(pages) if templates is None else templates
    keyed_pages = pages.select(
        "page_id",
        "url",
        _extract_host(),
        _page_hash(),
        sanitize_text("html").alias("html"),
    )
    sections = templates.select("host", "section").where("size(section) > 0")
    section = _root_section()
    if not sections.isEmpty():
        candidate_pages = _get_pages_with_host(pages).join(
            prepare_join_keys(sections.select("host").distinct()), "host", "semi"
        )
        assignments = _select_best_sections(
            _match_sections(candidate_pages, sections, ["host"])
        )
        keyed_pages = keyed_pages.join(assignments, ["host", "page"], "left")
        section = coalesce("section", section)
    template_chain = array_append("outer", col("template")).alias("templates")
    return (
        keyed_pages.withColumn("part", _section_hash(section))
        .join(
            prepare_join_keys(
                templates.select("host", _section_hash(), template_chain)
            ),
            _SECTION_KEY,
            "left",
        )
        .select("page_id", "url", extract_text("html", "templates").alias("text"))
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def _extract_page_text(html: str, templates: list[dict]) -> str:
    page = Page(html)
    template = Template(**templates[0])
    for child_template in templates[1:]:
        template = template.refined(Template(**child_template), page)
    return "\n\n".join(template.main_blocks(page))


def _aggregate_tokens(pages: DataFrame, min_pages: int) -> DataFrame:
    """Aggregate tokens that occur on at least ``min_pages`` of a section's ``part_pages`` pages."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = (
                extract_page_tokens(Page(html)) for html in batch["html"].to_pylist()
            )
            if rows := [
                (i, *row) for i, page_tokens in enumerate(tokens) for row in page_tokens
            ]:
                page_indices, *columns = map(pa.array, zip(*rows))
                keys = batch.select([*_SECTION_KEY, "page"]).take(page_indices)
                yield pa.record_batch([*keys.columns, *columns], column_names)

    schema = StructType.fromDDL(
        f"host string, part bigint, page bigint, {TOKEN_SCHEMA}"
    )
    column_names = schema.names
    token_stats = stored(
        map_slices(
            pages.select("host", _section_hash(), "page", "html"),
            "html",
            tokenize,
            schema,
        )
        .groupBy(*_SECTION_KEY, "token", "parent", "tag")
        .agg(
            F.sum(F.hash("page", "uses")).alias("vector"),
            count("*").alias("pages"),
            avg("position").alias("position"),
            F.min("slot").alias("slot"),
            *(F.sum(name).alias(name) for name in ("uses", "chars")),
        )
        .where(col("pages") >= min_pages)
    )
    page_counts = pages.groupBy("host", "section").agg(count("*").alias("part_pages"))
    return lookup_join(
        token_stats, page_counts.withColumn("part", _section_hash()), _SECTION_KEY
    )


def _infer_templates(tokens: DataFrame) -> DataFrame:
    def infer_template(group: pa.Table) -> pa.Table:
        token_stats = [
            TokenStats(**row) for row in group.select(TokenStats._fields).to_pylist()
        ]
        template = pa.array([asdict(Template.deduce(token_stats))], template_type)
        return (
            group.select(["host", "section"])
            .take([0])
            .append_column("template", template)
        )

    template_type = to_arrow_type(StructType.fromDDL(TEMPLATE_SCHEMA))
    schema = f"host string, section {_SECTION_TYPE}, template struct<{TEMPLATE_SCHEMA}>"
    return tokens.groupBy(*_SECTION_KEY).applyInArrow(infer_template, schema)


def _with_outer_templates(templates: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add the ancestor templates as ``outer``, using the last entry in ``levels``."""
    if not levels:
        return templates.withColumn("outer", array().cast(_TEMPLATES_TYPE))
    ancestors = array_append("outer", col("template")).alias("outer")
    children = templates.withColumn("part", _parent_section_hash())
    return lookup_join(
        children, levels[-1].select("host", _section_hash(), ancestors), _SECTION_KEY
    ).drop("part")


def _assign_subsections(pages: DataFrame, sections: DataFrame) -> DataFrame:
    """Assign each page to a matching child of its current section, dropping unmatched pages."""
    sections = sections.withColumn("part", _parent_section_hash())
    pages = pages.select("host", _section_hash(), "page", "html")
    candidate_pages = pages.join(
        prepare_join_keys(sections.select(*_SECTION_KEY).distinct()),
        _SECTION_KEY,
        "semi",
    )
    assignments = _select_best_sections(
        _match_sections(candidate_pages, sections, _SECTION_KEY)
    )
    return pages.drop("part").join(assignments, ["host", "page"])


def _match_sections(
    pages: DataFrame, sections: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join pages to sections on ``join_keys`` where the page has all the section's elements."""

    def extract_paths(htmls: pa.Array) -> pa.Array:
        paths = (
            list({element.path for element in Page(html).elements})
            for html in htmls.to_pylist()
        )
        return pa.array(paths, pa.list_(pa.int64()), size=len(htmls))

    token = explode(sliced_udf(extract_paths, "array<bigint>")("html")).alias("token")
    elements = pages.select(*join_keys, "page", token)
    required_tokens = sections.select(
        *join_keys, explode("section.token").alias("token")
    ).distinct()
    grouped = lookup_join(elements, required_tokens, [*join_keys, "token"]).groupBy(
        *join_keys, "page"
    )
    page_tokens = grouped.agg(collect_set("token").alias("held")).withColumn(
        "token", explode("held")
    )
    keyed_sections = sections.withColumn("token", element_at("section.token", -1))
    candidates = lookup_join(page_tokens, keyed_sections, [*join_keys, "token"])
    return candidates.where(size(array_except("section.token", "held")) == 0)


def _select_best_sections(matches: DataFrame) -> DataFrame:
    """Select each page's section, preferring the most frequent element at every level."""
    return prepare_join_keys(
        matches.groupBy("host", "page").agg(F.max("section").alias("section"))
    )


def _get_pages_with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        _extract_host(), _page_hash(), sanitize_text("html").alias("html")
    ).where("host <> ''")


def _root_section() -> Column:
    return array().cast(_SECTION_TYPE)


def _section_hash(section: Column | str = "section") -> Column:
    return xxhash64(section).alias("part")


def _parent_section_hash() -> Column:
    return _section_hash(F.slice("section", 1, size("section") - 1))


def _page_hash() -> Column:
    return xxhash64("page_id", "url", "html").alias("page")


def _extract_host() -> Column:
    return lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host")
