"""Extract the main text of web pages using a per-host consensus on the content path.

Scored in isolation, a page with a short article and long comments selects the comments. However, pages on the same host
share templates, and most of them select the correct container. Comparing them also identifies template boilerplate
regardless of language or element name, because that text is identical across articles.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from revmart.llm.batches import blocks, limit_arrow_batch_size, sanitize_text
from revmart.llm.containers import ballot, outline
from revmart.operators.frames import aggregate, materialize
from revmart.operators.ranking import get_top_n_per_group
from revmart.operators.skew import MAX_BROADCAST_HASHES, skew_join

MIN_VOTES = 2
MIN_VOTE_SHARE = 1 / 3
TEMPLATES_PER_HOST = 16
# Text is static if it is identical across this many articles and too long to be a label inside them.
MIN_ARTICLES = 8
MIN_STATIC_TEXT_LENGTH = 40

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_VOTE_SCHEMA = "struct<article: long, paths: array<struct<path: string, score: double, length: long, checksum: long>>>"
_OUTLINE_SCHEMA = """struct<
    blocks: array<string>,
    paths: array<struct<path: string, score: double, parts: array<struct<first: int, size: int>>>>
>"""
# Each article sets one bit of a 64-bit bitmap that tasks can merge. Its bit count is a lower bound on distinct articles.
_IS_STATIC_TEXT = f"""min(col.checksum) = max(col.checksum) AND min(col.length) >= {MIN_STATIC_TEXT_LENGTH}
    AND bit_count(bit_or(shiftleft(1L, pmod(hash(article), 64)))) >= {MIN_ARTICLES}"""


def learn_host_paths(pages: DataFrame) -> DataFrame:
    """Learn each host's content paths and static text paths by voting over ``pages`` (url, html).

    Each page votes for its highest-scoring container path. A path wins with at least ``MIN_VOTES`` votes and at least
    ``MIN_VOTE_SHARE`` of the host's pages that have text there, so each of a host's templates can have its own winner.

    A path is static (``is_fixed``) if all those pages have identical text there although their articles differ. Static
    paths cannot win. If one received votes, as a long disclaimer would, the host's vote is rerun without it. The top
    ``TEMPLATES_PER_HOST`` paths of each kind, winning and static, are kept, ordered by votes, pages and path.

    Votes are partially aggregated before the shuffle, so large hosts do not cause skew. Duplicate rows each vote, and
    pages with no host or no text do not vote.

    Returns:
        One row per path: host, path, votes, pages, is_fixed, and position (1-based rank within host and is_fixed).
    """
    host_pages = pages.select(_extract_host().alias("host"), "html").dropna(
        subset="host"
    )
    first_pass = materialize(
        _elect(host_pages.withColumn("fixed", F.lit(None).cast("array<long>")))
    )
    rerun_hosts = first_pass.where("is_fixed AND votes > 0").select("host")
    if rerun_hosts.isEmpty():
        return first_pass
    second_pass = _elect(
        _with_host_paths(
            host_pages, first_pass.join(rerun_hosts, "host", "left_semi"), "inner"
        )
    )
    content_paths = (
        first_pass.join(rerun_hosts, "host", "left_anti")
        .unionByName(second_pass)
        .where("NOT is_fixed")
    )
    return content_paths.unionByName(first_pass.where("is_fixed"))


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the article text from ``pages`` (page_id, url, html), one block per line in document order.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, markup and the host's static text are removed.
    Text is taken from the host's highest-ranked winning path present on the page. A page with none of these paths, or
    no host, falls back to its own best path. Pages are re-parsed here to avoid persisting a parsed copy, and are
    shuffled only if there are too many host paths to broadcast.

    Pages are never truncated. Null or empty html, or a page without an article, produces empty text. Each input row
    produces one output row, including duplicate rows and rows with a null id. Empty input produces empty output.

    Args:
        host_paths: Output of ``learn_host_paths`` from an earlier crawl. Learned from ``pages`` if omitted.

    Returns:
        page_id, url, text, path (where the text came from), and by_consensus (whether the host's vote chose that path).
    """
    host_paths = learn_host_paths(pages) if host_paths is None else host_paths
    joined = _with_host_paths(
        pages.select("page_id", "url", "html", _extract_host().alias("host")),
        host_paths,
    )
    parsed = joined.select(
        "page_id",
        "url",
        "winners",
        _parse_html_column(outline, _OUTLINE_SCHEMA).alias("outline"),
    )
    matched = parsed.selectExpr(
        "*",
        "flatten(transform(winners, winner -> filter(outline.paths, own -> xxhash64(own.path) = winner))) AS won",
    )
    lines = "flatten(transform(chosen.parts, part -> slice(outline.blocks, part.first + 1, part.size)))"
    return matched.selectExpr(
        "*", "coalesce(get(won, 0), outline.paths[0]) AS chosen"
    ).selectExpr(
        "page_id",
        "url",
        f"array_join({lines}, chr(10)) AS text",
        "chosen.path",
        "get(won, 0) IS NOT NULL AS by_consensus",
    )


def _elect(pages: DataFrame) -> DataFrame:
    """Run one voting round over ``pages`` (host, html, fixed) and return the winning and static paths."""
    page_votes = pages.select(
        "host", _parse_html_column(ballot, _VOTE_SCHEMA).alias("ballot")
    )
    stats = aggregate(
        page_votes.selectExpr(
            "host", "ballot.article", "posexplode_outer(ballot.paths)"
        ).where("col.score > 0"),
        ["host", "col.path AS path"],
        votes="count_if(pos = 0)",
        pages="count(*)",
        is_fixed=_IS_STATIC_TEXT,
    )
    paths = stats.where(
        stats.is_fixed
        | ((stats.votes >= MIN_VOTES) & (stats.votes / stats.pages >= MIN_VOTE_SHARE))
    )
    order = [F.desc("votes"), F.desc("pages"), F.asc("path")]
    return get_top_n_per_group(paths, ["host", "is_fixed"], order, TEMPLATES_PER_HOST)


def _with_host_paths(
    pages: DataFrame, paths: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each page to the hashes of its host's ranked winning paths (``winners``) and static paths (``fixed``)."""
    by_host = aggregate(
        paths,
        ["xxhash64(host) AS host_hash"],
        winners="sort_array(collect_list(IF(is_fixed, NULL, struct(position, xxhash64(path) AS path)))).path",
        fixed="collect_list(IF(is_fixed, crc32(binary(path)), NULL))",
    )
    by_host = materialize(by_host)
    if (
        by_host.selectExpr("sum(size(winners) + size(fixed))").first()[0] or 0
    ) <= MAX_BROADCAST_HASHES:
        by_host = F.broadcast(by_host)
    return skew_join(
        pages.withColumn("host_hash", F.xxhash64("host")), by_host, "host_hash", how
    )


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _parse_html_column(parser: Callable[[str, set[int]], tuple], schema: str) -> Column:
    """Apply ``parser`` to each row's ``html`` and ``fixed``, returning a column of the DDL type ``schema``."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    @F.arrow_udf(schema)
    def parse(sources: pa.Array, fixed: pa.Array) -> pa.Array:
        static_paths = (set(paths or ()) for paths in fixed.to_pylist())
        parsed = (
            list(map(parser, block.to_pylist(), static_paths))
            for block in blocks(sources)
        )
        return pa.concat_arrays([pa.array(pages, arrow_type) for pages in parsed])

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-parse a page for each pushed-down filter.
    return parse.asNondeterministic()(sanitize_text("html"), "fixed")
