"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

Inference is a tree aggregation. Each task aligns its pages into one partial wrapper per host, and
the partial wrappers are merged in two shuffles, the first of them salted. No task has to collect
all of a host's pages, and HTML is shuffled only if there are too many wrappers to broadcast.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lower, regexp_extract, spark_partition_id

from hirelake.llm.articles import extract_article_blocks
from hirelake.llm.batches import slice_batches
from hirelake.llm.corpus import null_to_empty
from hirelake.llm.html_tokens import parse
from hirelake.llm.wrappers import (
    Term,
    align,
    dumps,
    format_wrapper,
    loads,
    build_page_wrapper,
    trim,
)
from hirelake.operators.skew import lookup_join

_HOST_PATTERN = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_NUM_SALTS = 32
_MAX_BUFFERED_HOSTS = 256
_TRIM_INTERVAL = 32
_WRAPPERS_SCHEMA = "host string, n_pages bigint, wrapper string"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    return lower(regexp_extract(null_to_empty(url), _HOST_PATTERN, 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host, returning `host`, `n_pages` and the JSON-encoded `wrapper`.

    A wrapper exceeding `wrappers.MAX_TERMS` is pruned to half that limit, keeping the most
    frequent terms.
    """

    def infer_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_host_wrappers(
            (host, build_page_wrapper(parse(html)))
            for host, html in _iter_host_values(batches, "text")
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_host_wrappers(
            (host, loads(partial))
            for host, partial in _iter_host_values(batches, "wrapper")
        )

    wrappers = (
        _select_pages_with_host(pages)
        .drop("page_id", "url")
        .mapInArrow(infer_partials, _WRAPPERS_SCHEMA)
    )
    for partition_keys in (["host", spark_partition_id() % _NUM_SALTS], ["host"]):
        partitioned = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = partitioned.mapInArrow(merge_partials, _WRAPPERS_SCHEMA)
    return wrappers


def describe_wrappers(wrappers: DataFrame) -> DataFrame:
    """Return `host`, `n_pages` and each wrapper formatted as a readable regular `expression`."""

    @arrow_udf("string")
    def format_wrappers(serialized: pa.Array) -> pa.Array:
        return pa.array(
            [format_wrapper(loads(wrapper.as_py())) for wrapper in serialized],
            pa.string(),
        )

    return wrappers.select(
        "host", "n_pages", format_wrappers("wrapper").alias("expression")
    )


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url` and `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null, empty and boilerplate-only pages yield an empty string. Pages without a
    host share one wrapper. `wrappers` may come from an earlier crawl: any page or section they do
    not match falls back to its own wrapper. Ties between article candidates go to the first.
    Pages are never truncated and duplicate rows are preserved. Other columns are ignored, and
    empty input produces no rows.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrapper_cache: dict[str, Term | None] = {}
        for batch in slice_batches(batches):
            if len(wrapper_cache) > _MAX_BUFFERED_HOSTS:
                wrapper_cache.clear()
            articles = []
            for (host, html), wrapper in zip(
                _iter_host_values([batch], "text"), batch["wrapper"]
            ):
                if host not in wrapper_cache:
                    wrapper_cache[host] = (
                        loads(wrapper.as_py()) if wrapper.is_valid else None
                    )
                articles.append(
                    "\n\n".join(
                        extract_article_blocks(parse(html), wrapper_cache[host])
                    )
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(articles)
            )

    pages_with_host = _select_pages_with_host(pages)
    host_wrappers = wrappers.select("host", "wrapper")
    joined = lookup_join(
        pages_with_host, host_wrappers, ["host"], ["page_id", "url"], "left"
    )
    return joined.mapInArrow(
        extract_partition,
        f"page_id {pages_with_host.dtypes[0][1]}, url string, text string",
    )


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    host = extract_host("url")
    html = null_to_empty("html")
    return pages.select("page_id", "url", host.alias("host"), html.alias("text"))


def _iter_host_values(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[str, str]]:
    for batch in batches:
        yield from zip(
            batch["host"].to_pylist(), (value.as_py() for value in batch[column])
        )


def _merge_host_wrappers(
    partials: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge partial wrappers by host. Input sorted by host yields exactly one row per host."""
    wrappers: dict[str, Term] = {}
    for host, partial in partials:
        if host in wrappers:
            if align(wrappers[host], partial).seen % _TRIM_INTERVAL < partial.seen:
                trim(wrappers[host])
            continue
        if len(wrappers) == _MAX_BUFFERED_HOSTS:
            yield _to_record_batch(wrappers)
            wrappers = {}
        wrappers[host] = partial
    if wrappers:
        yield _to_record_batch(wrappers)


def _to_record_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "host": list(wrappers),
            "n_pages": [wrapper.seen for wrapper in wrappers.values()],
            "wrapper": [dumps(trim(wrapper)) for wrapper in wrappers.values()],
        }
    )
