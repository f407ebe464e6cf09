"""Extract the main text of web pages using wrappers (page templates) inferred from all pages of the same host."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelrank.llm.articles import extract_article_blocks
from reelrank.llm.batches import map_rows
from reelrank.llm.columns import text_or_empty
from reelrank.llm.html_tokens import parse_page
from reelrank.llm.wrappers import Pattern, split_regions, text_hash
from reelrank.operators.joins import lookup_join
from reelrank.runtime import Limit
from reelrank.sources.scratch import stage

# Wrappers are broadcast up to this total size. Above it, each page is joined to the wrappers for its regions.
BROADCAST_WRAPPER_BYTES = Limit("spark.reelrank.llm.broadcastWrapperBytes", 16 << 20)

# Each region's outlines are hashed into this many buckets and aligned per bucket; the partial wrappers are then merged.
_PARTS_PER_REGION = 1_024
_OUTLINE_SCHEMA = "place string, outline string, texts array<struct<chars: long, link_chars: long, hash: long>>"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper``, serialized for ``Pattern.loads``, per region key (``place``). Pages without a host are skipped.

    Regions with the same outline are aggregated before alignment, and outlines are aligned in sorted order, so
    the result does not depend on partitioning or row order.
    """
    valid_pages = pages.select(_host(), text_or_empty("html")).where(col("host") != "")
    outlines = stage(
        map_rows(valid_pages, _extract_outlines, _OUTLINE_SCHEMA).withColumn(
            "shape", xxhash64("place", "outline")
        )
    )
    constant_hash = when(
        F.min("text.hash") == F.max("text.hash"), F.min("text.hash")
    ).alias("constant")
    totals = struct(
        F.sum("text.chars").alias("chars"),
        F.sum("text.link_chars").alias("link_chars"),
        constant_hash,
    )
    text_stats = (
        outlines.select("shape", posexplode("texts").alias("number", "text"))
        .groupBy("shape", "number")
        .agg(totals.alias("totals"))
        .groupBy("shape")
        .agg(
            sort_array(collect_list(struct("number", "totals")))["totals"].alias(
                "texts"
            )
        )
    )
    outline_stats = (
        outlines.groupBy("shape", "place", "outline")
        .count()
        .join(text_stats, "shape", "left")
    )
    bucketed = outline_stats.select(
        "place",
        pmod("shape", _PARTS_PER_REGION).alias("part"),
        "outline",
        "count",
        "texts",
    )
    sorted_outlines = bucketed.repartition("place", "part").sortWithinPartitions(
        "place", "part", "outline"
    )
    partial_wrappers = map_rows(
        sorted_outlines, _align_outlines, "place string, part long, wrapper string"
    )
    by_region = partial_wrappers.repartition("place").sortWithinPartitions(
        "place", "part"
    )
    return stage(
        map_rows(by_region, _merge_partial_wrappers, "place string, wrapper string")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for every row of ``pages``, inferring ``wrappers`` if not given.

    The text is the article's blocks in document order, separated by blank lines; it is empty if the HTML is null or has
    no article. If two parts of a page tie on weight, both count as the article. A page without a URL or a wrapper is
    used as its own wrapper. Pages are parsed in full regardless of size or depth, duplicate rows and rows with a null
    id are preserved, and other columns are ignored. Empty input gives empty output.
    """
    wrappers = (
        infer_wrappers(pages)
        if wrappers is None
        else wrappers.select("place", "wrapper")
    )
    keys = col("page_id").cast("long"), col("url").cast("string")
    rows = pages.select(*keys, _host(), text_or_empty("html").alias("html"))
    (n_bytes,) = wrappers.agg(
        F.sum(octet_length("place") + octet_length("wrapper"))
    ).first()
    if (n_bytes or 0) <= BROADCAST_WRAPPER_BYTES.of(pages.sparkSession):
        rows = rows.withColumn("own", lit(None).cast("string"))
        shared = dict(wrappers.collect())
    else:
        rows = _with_page_wrappers(rows, wrappers)
        shared = {}
    return map_rows(
        rows,
        partial(_extract_page_texts, shared=shared),
        "page_id long, url string, text string",
    )


def _with_page_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add an ``own`` column with a JSON map from each of the page's region keys to its wrapper."""
    keyed = rows.withColumn("digest", sha2(concat_ws("/", "host", "html"), 256))
    regions = stage(
        map_rows(
            keyed.select("digest", "host", "html"),
            _extract_region_keys,
            "digest string, place string",
        ).distinct()
    )
    wrappers_json = to_json(
        map_from_entries(collect_list(struct("place", "wrapper")))
    ).alias("own")
    page_wrappers = stage(
        lookup_join(regions, wrappers, "place").groupBy("digest").agg(wrappers_json)
    )
    return lookup_join(keyed, page_wrappers, "digest", "left").select(
        *rows.columns, "own"
    )


def _host() -> Column:
    return lower(
        regexp_extract(text_or_empty("url"), r"^[^/]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    ).alias("host")


def _extract_outlines(rows: Iterable[tuple]) -> Iterator[tuple]:
    for host, markup in rows:
        if (page := parse_page(markup)).children:
            for region_key, region in split_regions(page, host):
                text_stats = [
                    (len(block.text), block.link_chars, text_hash(block.text))
                    for block in region.texts()
                ]
                yield region_key, json.dumps(
                    region.outline(), separators=(",", ":")
                ), text_stats


def _extract_region_keys(rows: Iterable[tuple]) -> Iterator[tuple]:
    for digest, host, markup in rows:
        for region_key in dict(split_regions(parse_page(markup), host)):
            yield digest, region_key


def _merge_into_wrapper(patterns: Iterator[Pattern]) -> str:
    wrapper = next(patterns)
    for pattern in patterns:
        wrapper.absorb(pattern)
    return wrapper.dumps()


def _align_outlines(rows: Iterable[tuple]) -> Iterator[tuple]:
    for key, group in groupby(rows, itemgetter(0, 1)):
        patterns = (
            Pattern.of_pages(json.loads(outline), n, iter(text_stats or ()))
            for *_, outline, n, text_stats in group
        )
        yield *key, _merge_into_wrapper(patterns)


def _merge_partial_wrappers(rows: Iterable[tuple]) -> Iterator[tuple]:
    for region_key, group in groupby(rows, itemgetter(0)):
        yield region_key, _merge_into_wrapper(
            Pattern.loads(wrapper) for *_, wrapper in group
        )


def _extract_page_texts(
    rows: Iterable[tuple], shared: Mapping[str, str]
) -> Iterator[tuple]:
    load_wrapper = lru_cache(maxsize=1_024)(
        lambda wrapper: wrapper and Pattern.loads(wrapper)
    )
    for page_id, url, host, markup, wrappers_json in rows:
        wrappers = json.loads(wrappers_json) if wrappers_json else shared
        blocks = extract_article_blocks(
            split_regions(parse_page(markup), host),
            lambda key: load_wrapper(wrappers.get(key)),
        )
        yield page_id, url, "\n\n".join(blocks)
