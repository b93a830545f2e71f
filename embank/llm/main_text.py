"""Main-text extraction from web pages, using per-host voting on the content path.

Scoring a page in isolation is unreliable, because boilerplate can outscore a short article. So every page votes for the
DOM path of its highest-scoring container, and a second pass extracts the text at the paths that win within its host.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    lower,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from embank.llm.frames import make_row_udf, temp_column_name, sanitize_text
from embank.llm.html_blocks import Element, Page, parse_page
from embank.operators.skew import join_skewed
from embank.session import apply_tuning_defaults
from embank.sources.scratch import stage

# A host may use several templates, so any path with at least 1/N of its votes can be selected.
MIN_VOTE_SHARE_DENOMINATOR = 10

_DEPTH_DECAY = 0.7
_TAG_BONUS = {"article": 2.5, "main": 1.5}
_BOILERPLATE_PENALTY = 0.1


def _host_hash() -> Column:
    """Hash the host in ``url``, ignoring case, port and a leading ``www``. Return null if there is no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)"
    host = regexp_extract(lower(sanitize_text("url")), pattern, 1)
    return when(host != "", xxhash64(host))


def _score_container(container: Element) -> float:
    """Weight a container's score. A non-root one with a title gets the ``article`` bonus despite boilerplate hints."""
    if container.has_title and container.parent:
        return container.score * _TAG_BONUS["article"]
    return container.score * _TAG_BONUS.get(
        container.tag, _BOILERPLATE_PENALTY if container.is_doubtful else 1
    )


def _best_path(page: Page) -> int | None:
    return max(page.containers, key=_score_container).path if page.containers else None


def _vote_for_path(source: str) -> int | None:
    return _best_path(parse_page(source, _DEPTH_DECAY))


def _extract_text(source: str, winners: list[int] | None) -> str:
    page = parse_page(source, _DEPTH_DECAY)
    non_empty_paths = {element.path for element in page.containers}
    matching_paths = (
        path
        for paths in (non_empty_paths, page.empty_paths)
        for path in winners or ()
        if path in paths
    )
    path = next(matching_paths, _best_path(page))
    containers = [element for element in page.containers if element.path == path]
    lead = page.lead_of(containers[0]) if containers else []
    return "\n\n".join(
        lead
        + [
            block
            for element in containers
            for block in page.blocks[element.first_block : element.stop_block]
        ]
    )


def find_content_paths(pages: DataFrame) -> DataFrame:
    """Return ``(host, pages, paths)``: each host's hash, page count and winning paths, by descending vote count."""
    page_votes = pages.select(
        _host_hash().alias("host"),
        make_row_udf(_vote_for_path, "bigint")(sanitize_text("html")).alias("path"),
    )
    vote_counts = stage(
        page_votes.filter(isnotnull("host"))
        .groupBy("host", "path")
        .agg(count("*").alias("votes"))
    )
    valid_votes = when(isnotnull("path"), col("votes"))
    host_totals = vote_counts.groupBy("host").agg(
        F.sum("votes").alias("pages"), F.sum(valid_votes).alias("voters")
    )
    # At most this many paths can qualify, and Spark applies the per-host limit before the shuffle.
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("votes"), "path"))
    top_paths = (
        vote_counts.dropna()
        .withColumn("rank", rank)
        .filter(col("rank") <= MIN_VOTE_SHARE_DENOMINATOR)
    )
    # Require at least two votes, so that a single page cannot override another page's best path.
    has_enough_votes = (col("votes") > 1) & (
        col("votes") * MIN_VOTE_SHARE_DENOMINATOR >= col("voters")
    )
    winning_paths = sort_array(
        collect_list(when(has_enough_votes, struct("rank", "path")))
    )["path"]
    return (
        host_totals.join(top_paths, "host", "left")
        .groupBy("host", "pages")
        .agg(winning_paths.alias("paths"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages(url, html, ...)``: the article's blocks in page order, separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed. Character
    references are decoded and whitespace inside a block is collapsed. Pages are parsed in full, without truncation. A
    title and a lead adjacent to the article body are included.

    Each page uses the most-voted winning path that contains text, with ties broken by path hash. If its matching
    containers are all empty, its text is empty. With no match or no host, it falls back to its own best container. Null
    or empty ``html`` gives an empty string. Every input row is returned once, duplicate rows each cast a vote, and an
    existing ``text`` column is replaced. Empty input gives empty output. The pages of large hosts are not shuffled.
    """
    apply_tuning_defaults(pages.sparkSession)
    host_col = temp_column_name()
    n_pages_col = temp_column_name()
    paths_col = temp_column_name()
    content_paths = stage(find_content_paths(pages)).toDF(
        host_col, n_pages_col, paths_col
    )
    with_host = pages.withColumn(host_col, _host_hash())
    with_paths = join_skewed(
        with_host.filter(isnotnull(host_col)), content_paths, [host_col], n_pages_col
    )
    with_paths = with_paths.unionByName(
        with_host.filter(isnull(host_col)), allowMissingColumns=True
    )
    return with_paths.withColumn(
        "text", make_row_udf(_extract_text, "string")(sanitize_text("html"), paths_col)
    ).drop(host_col, n_pages_col, paths_col)
