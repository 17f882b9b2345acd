"""Extract the main text of web pages using wrappers inferred per host."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.article_slots import article_slots
from tillhouse.llm.documents import lookup_join, packed, unpack_rows
from tillhouse.llm.html_blocks import parse
from tillhouse.llm.layouts import MERGE_BUCKET_COUNTS, build_wrappers_by_layout
from tillhouse.llm.scratch import ScratchSpace, stored
from tillhouse.llm.tasks import (
    Batches,
    batch_udf,
    configure_llm_session,
    row_udf,
    iter_rows,
)
from tillhouse.llm.wrappers import Node, decode, encode, generalise, match, wrapper_of
from tillhouse.operators.skew import skew_join

_PARTIAL_SCHEMA = "host string, shape long, wrapper binary, nodes long"
_PARTIAL_TYPE = pa.struct(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "wrapper": pa.binary(),
        "nodes": pa.int64(),
    }
)
_NODES_PER_TASK = 200_000
_CACHED_WRAPPERS = 128


def infer_wrappers(pages: DataFrame, max_nodes: int = 2000) -> DataFrame:
    """Return one row per inferred ``wrapper``, with its ``host``, the page ``shapes`` it covers and its ``expression``.

    A host gets a single wrapper if it fits within ``max_nodes``. Otherwise its pages are split by layout across
    several wrappers, each limited to the larger of ``max_nodes`` and four times its smallest page. Pages that
    individually exceed ``max_nodes`` are aligned the same way, separately from the rest, so every page with a
    host belongs to one wrapper. The host's default wrapper has null ``shapes`` and covers all unlisted shapes.

    The result does not depend on the order or partitioning of the pages.
    """
    valid_pages = pages.select(_extract_host().alias("host"), "html").filter(
        (F.col("host") != "") & F.col("html").isNotNull()
    )
    with ScratchSpace(configure_llm_session(pages.sparkSession)) as scratch:
        shapes = scratch.table(valid_pages.mapInArrow(_wrap_pages, _PARTIAL_SCHEMA))
        partials = shapes_within_limit = shapes.filter(F.col("nodes") <= max_nodes)
        for num_buckets in MERGE_BUCKET_COUNTS:
            bucketed = partials.select(
                "host",
                (F.col("shape") % num_buckets).alias("share"),
                "shape",
                "wrapper",
            )
            ordered = bucketed.repartition("host", "share").sortWithinPartitions(
                "host", "share", "shape"
            )
            partials = ordered.mapInArrow(
                partial(_merge_buckets, max_nodes=max_nodes), _PARTIAL_SCHEMA
            )
        hosts = scratch.table(partials.select("host", "wrapper"))
        wrappers = hosts.dropna().withColumn("shapes", F.lit(None).cast("array<long>"))
        overflow_shapes = skew_join(
            shapes_within_limit,
            hosts.filter(F.col("wrapper").isNull()),
            "host",
            "left_semi",
        )
        unmerged_shapes = overflow_shapes.unionByName(
            shapes.filter(F.col("nodes") > max_nodes)
        )
        if not unmerged_shapes.isEmpty():
            wrappers = _union_wrappers(
                wrappers, build_wrappers_by_layout(unmerged_shapes, max_nodes, scratch)
            )
        wrappers = stored(wrappers)
    return wrappers.withColumn(
        "expression", row_udf(lambda wrapper: str(decode(wrapper)), "string")("wrapper")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column containing the article's blocks in page order, separated by blank lines.

    Each page is matched against the applicable wrapper for its host, and the article is read from the slots.
    Wrappers are inferred from ``pages`` by default. Character references are decoded and whitespace within a
    block is collapsed. If ``url`` is null or has no host, or no wrapper matches, one is built from the page itself.

    If ``html`` is null, empty or contains no article, the text is empty. Long, deeply nested and unclosed
    markup is parsed in full. Every input row produces a result, and duplicate rows count as separate pages
    of their host. Other columns pass through, and an existing ``text`` column is replaced.
    """
    configure_llm_session(pages.sparkSession)
    host_wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper", "shapes"
    )
    rows = _with_wrapper(packed(pages, host=_extract_host()), host_wrappers)
    extracted = batch_udf(_make_extractor, "string")(F.struct("row.html", "wrapper"))
    return unpack_rows(rows.withColumn("extracted", extracted), text=F.col("extracted"))


def _union_wrappers(host_wrappers: DataFrame, layout_wrappers: DataFrame) -> DataFrame:
    """Union host and layout wrappers. A host not in ``host_wrappers`` defaults to its wrapper with the most pages."""
    first_shape = F.col("shapes")[0]
    largest = layout_wrappers.groupBy("host").agg(
        F.max_by(first_shape, F.struct("pages", first_shape)).alias("main")
    )
    with_default = skew_join(
        layout_wrappers,
        largest.join(host_wrappers, "host", "left_anti"),
        "host",
        "left",
    )
    explicit_shapes = F.when(~first_shape.eqNullSafe(F.col("main")), F.col("shapes"))
    return host_wrappers.unionByName(
        with_default.select("host", "wrapper", explicit_shapes.alias("shapes"))
    )


def _with_wrapper(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its ``wrapper``. Pages are only parsed for the lookup if their host has multiple wrappers."""
    host_bytes = F.length("host")
    layout_wrappers = wrappers.filter(F.col("shapes").isNotNull())
    if layout_wrappers.isEmpty():
        return lookup_join(
            pages,
            wrappers.drop("shapes"),
            "host",
            F.length("wrapper") + host_bytes,
            "left",
        )

    def build_join_key(shape: Column) -> Column:
        return F.concat_ws("/", "host", shape.cast("string"))

    multi_wrapper_hosts = layout_wrappers.select(
        "host", F.lit(True).alias("divided")
    ).distinct()
    pages = lookup_join(pages, multi_wrapper_hosts, "host", host_bytes, "left")
    shape_udf = row_udf(
        lambda html: None if html is None else _hash_shape(wrapper_of(parse(html))),
        "long",
    )
    pages = pages.withColumn(
        "shape", build_join_key(shape_udf(F.when(F.col("divided"), F.col("row.html"))))
    )
    wrapper_key = build_join_key(F.col("shapes")[0]).alias("name")
    shape_lookup = layout_wrappers.select(
        wrapper_key, F.explode(F.transform("shapes", build_join_key)).alias("shape")
    )
    pages = lookup_join(pages, shape_lookup, "shape", 2 * F.length("name"), "left")
    pages = pages.withColumn("name", F.coalesce("name", "host"))
    return lookup_join(
        pages,
        wrappers.select(wrapper_key, "wrapper"),
        "name",
        F.length("wrapper") + F.length("name"),
        "left",
    )


def _hash_shape(wrapper: Node) -> int:
    return xxh3_64_intdigest(str(wrapper).encode()) >> 1


def _extract_host() -> Column:
    authority_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
    return F.coalesce(F.lower(F.regexp_extract("url", authority_pattern, 1)), F.lit(""))


def _wrap_pages(batches: Batches) -> Batches:
    """Build a wrapper for each page and pre-aggregate by host and shape before the shuffle."""
    buffer: dict[tuple[str, int], Node] = {}
    num_nodes = 0
    for host, html in (row for batch in batches for row in iter_rows(batch)):
        wrapper = wrapper_of(parse(html))
        key = host, _hash_shape(wrapper)
        if key in buffer:
            generalise(buffer[key], wrapper)
            continue
        buffer[key] = wrapper
        num_nodes += wrapper.size()
        if num_nodes > _NODES_PER_TASK:
            yield _to_record_batch(
                (*key, encode(wrapper), wrapper.size())
                for key, wrapper in buffer.items()
            )
            buffer, num_nodes = {}, 0
    yield _to_record_batch(
        (*key, encode(wrapper), wrapper.size()) for key, wrapper in buffer.items()
    )


def _merge_buckets(batches: Batches, max_nodes: int) -> Batches:
    merged_rows = []
    for key, rows in groupby(
        (row for batch in batches for row in iter_rows(batch)), key=lambda row: row[:2]
    ):
        merged_rows.append((*key, *_merged(rows, max_nodes)))
        if len(merged_rows) * max_nodes > _NODES_PER_TASK:
            yield _to_record_batch(merged_rows)
            merged_rows = []
    yield _to_record_batch(merged_rows)


def _merged(rows: Iterator[tuple], max_nodes: int) -> tuple[bytes | None, int | None]:
    """Return a bucket's merged wrapper and its size, or ``(None, None)`` if the host must be split by layout."""
    wrapper = None
    for _, shape_rows in groupby(rows, key=lambda row: row[2]):
        first_encoded = next(shape_rows)[3]
        if first_encoded is None:
            return None, None
        shape_wrapper = reduce(
            generalise, (decode(row[3]) for row in shape_rows), decode(first_encoded)
        )
        wrapper = (
            shape_wrapper if wrapper is None else generalise(wrapper, shape_wrapper)
        )
        if wrapper.size() > max_nodes:
            return None, None
    return encode(wrapper), wrapper.size()


def _make_extractor():
    cached_decode = lru_cache(_CACHED_WRAPPERS)(decode)
    cached_article_slots = lru_cache(_CACHED_WRAPPERS)(article_slots)

    def extract(html: str | None, encoded: bytes | None) -> str:
        parsed_page = parse(html or "")
        wrapper = cached_decode(encoded) if encoded else None
        blocks = match(wrapper, parsed_page) if wrapper else None
        if blocks is None:
            wrapper = wrapper_of(parsed_page)
            blocks = match(wrapper, parsed_page)
        selected_slots = cached_article_slots(
            wrapper, frozenset(slot for slot, _ in blocks)
        )
        return "\n\n".join(
            block.text for slot, block in blocks if slot in selected_slots
        )

    return lambda rows: pa.array(
        map(extract, *(column.to_pylist() for column in rows.flatten())), pa.string()
    )


def _to_record_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), _PARTIAL_TYPE))
