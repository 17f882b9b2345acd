"""Group pages by layout and build multiple wrappers when a single wrapper would be too large."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import PROSE, get_tag_name
from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.tasks import Batches, ddl_to_arrow_type, flat_map, iter_rows
from tillhouse.llm.wrappers import decode, encode, generalise
from tillhouse.operators.skew import skew_join

# Buckets per host at each stage of the tree merge, so no single task aligns all page shapes of a large site.
MERGE_BUCKET_COUNTS = (1024, 32, 1)

_PARTIAL_WRAPPER_SCHEMA = (
    "host string, oversized boolean, layout long, finished boolean, "
    "nodes long, shapes array<long>, bound long, pages long, wrapper binary"
)
# A class or id on fewer of a host's pages than this (e.g. one derived from a title) does not distinguish layouts.
_LAYOUT_PAGES = 3
# A wrapper can hold at least this many pages regardless of their size, which is enough to detect template text.
_HEADROOM_PAGES = 4
# A wrapper's shapes are listed in a single row, so shapes beyond this limit go into additional wrappers.
_SHAPES_PER_WRAPPER = 20_000


class _PartialWrapper(NamedTuple):
    """A wrapper covering a subset of page ``shapes``, limited to ``bound`` nodes."""

    nodes: int
    shapes: list[int]
    bound: int
    pages: int
    wrapper: bytes


def build_wrappers_by_layout(
    shapes: DataFrame, max_nodes: int, scratch: ScratchSpace
) -> DataFrame:
    """Merge page shapes into size-limited wrappers, each with its ``host``, ``shapes`` and ``pages`` count.

    Every shape belongs to exactly one wrapper. Shapes are merged within each layout first, so a layout is
    only split if it is too large on its own. Layouts that were not split are then merged with each other.
    """
    pending = shapes.join(
        _compute_layout_hashes(shapes), ["host", "shape"]
    ).withColumns(
        {
            "oversized": F.col("nodes") > max_nodes,
            "shapes": F.array("shape"),
            "bound": F.greatest(F.lit(max_nodes), _HEADROOM_PAGES * F.col("nodes")),
        }
    )
    first_shape = F.col("shapes")[0]
    layout = F.col("layout")
    stages = [(layout, first_shape % count) for count in MERGE_BUCKET_COUNTS] + [
        (F.pmod(layout, n), F.lit(0)) for n in MERGE_BUCKET_COUNTS
    ]
    keys = ["host", "oversized", "layout", "share"]
    finished = []
    for stage, (layout_key, bucket) in enumerate(stages, 1):
        bucketed = pending.withColumns({"layout": layout_key, "share": bucket}).select(
            *keys, "shapes", "bound", "wrapper"
        )
        ordered = bucketed.repartition(*keys).sortWithinPartitions(*keys, first_shape)
        merge = partial(
            _merge_groups,
            row_type=ddl_to_arrow_type(_PARTIAL_WRAPPER_SCHEMA),
            is_last=stage == len(stages),
        )
        partials = scratch.table(ordered.mapInArrow(merge, _PARTIAL_WRAPPER_SCHEMA))
        finished.append(partials.filter("finished"))
        pending = partials.filter("not finished")
    return reduce(DataFrame.union, finished).select(
        "host", "wrapper", "shapes", "pages"
    )


def _compute_layout_hashes(shapes: DataFrame) -> DataFrame:
    """Hash each shape's distinct container labels into a ``layout``, replacing rare labels with their tag names."""

    def extract_containers(host: str, shape: int, encoded: bytes) -> Iterator[tuple]:
        wrapper = decode(encoded)
        for label in {
            node.label
            for node in wrapper.walk()
            if get_tag_name(node.label) not in PROSE
        }:
            yield host, shape, label, get_tag_name(label), wrapper.pages

    schema = "host string, shape long, label string, tag string, pages long"
    containers = flat_map(
        shapes.select("host", "shape", "wrapper"), extract_containers, schema
    )
    label_stats = containers.groupBy("host", "label").agg(
        (F.sum("pages") >= _LAYOUT_PAGES).alias("common")
    )
    layout_labels = F.collect_set(
        F.when(F.col("common"), F.col("label")).otherwise(F.col("tag"))
    )
    by_shape = skew_join(containers, label_stats, ["host", "label"]).groupBy(
        "host", "shape"
    )
    return by_shape.agg(F.xxhash64(F.array_sort(layout_labels)).alias("layout"))


def _merge_groups(batches: Batches, row_type: pa.DataType, is_last: bool) -> Batches:
    """Merge each group's wrappers, marking them finished if more than one remains or this is the last stage."""
    for key, rows in groupby(
        (row for batch in batches for row in iter_rows(batch)), key=lambda row: row[:4]
    ):
        partials = []
        for (shapes, node_limit), shape_rows in groupby(rows, key=lambda row: row[4:6]):
            wrapper = reduce(generalise, (decode(row[6]) for row in shape_rows))
            partials.append(
                _PartialWrapper(
                    wrapper.size(), shapes, node_limit, wrapper.pages, encode(wrapper)
                )
            )
        partials = _merged(sorted(partials))
        merged_rows = [
            (*key[:3], is_last or len(partials) > 1, *partial_wrapper)
            for partial_wrapper in partials
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(merged_rows, row_type))


def _merged(partials: list[_PartialWrapper]) -> list[_PartialWrapper]:
    """Recursively merge sorted ``partials`` in halves with similar node counts.

    Filling wrappers greedily would leave a very small final wrapper.
    """
    if len(partials) == 1:
        return partials
    cumulative_nodes = list(
        accumulate(partial_wrapper.nodes for partial_wrapper in partials)
    )
    midpoint = bisect_right(cumulative_nodes, cumulative_nodes[-1] / 2)
    (left, *left_rest), (right, *right_rest) = _merged(partials[:midpoint]), _merged(
        partials[midpoint:]
    )
    merged = generalise(decode(left.wrapper), decode(right.wrapper))
    node_limit = min(left.bound, right.bound)
    num_nodes = merged.size()
    shapes = left.shapes + right.shapes
    if num_nodes > node_limit or len(shapes) > _SHAPES_PER_WRAPPER:
        return sorted([left, right, *left_rest, *right_rest])
    return sorted(
        [
            _PartialWrapper(
                num_nodes, shapes, node_limit, merged.pages, encode(merged)
            ),
            *left_rest,
            *right_rest,
        ]
    )
