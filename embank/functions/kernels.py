"""Arrow batch kernels for the few operations that need iteration or recursion.

The module is pickled by value with each task, so executors do not need the library installed.
"""

import json
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using pointer jumping."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def label_components(key: tuple[pa.Scalar], edges: pa.Table) -> pa.Table:
    """Return ``(tenant, node, component)`` rows for one tenant's ``(a, b)`` edges.

    Each component is labelled with its smallest node, so labels are deterministic across task retries and row orders.
    """
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique().sort()
    root = find_connected_components(
        len(nodes),
        *(pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab"),
    )
    return pa.table(
        {
            "tenant": pa.repeat(key[0], len(nodes)),
            "node": nodes,
            "component": nodes.take(root),
        }
    )


def _segment_distances(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    direction = ends - starts
    squared_length = (direction**2).sum(axis=1)
    dot_product = ((points - starts) * direction).sum(axis=1)
    fraction = np.divide(
        dot_product,
        squared_length,
        out=np.zeros_like(dot_product),
        where=squared_length > 0,
    ).clip(0, 1)
    return np.hypot(*(points - (starts + fraction[:, None] * direction)).T)


def _douglas_peucker(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Douglas-Peucker on many lines at once. Each pass splits every active span at its farthest vertex."""
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[starts] = keep_mask[ends] = True
    while (is_active := ends - starts > 1).any():
        starts, ends = starts[is_active], ends[is_active]
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        span_idx = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = (
            np.arange(len(span_idx)) - offsets[span_idx] + starts[span_idx] + 1
        )
        distances = _segment_distances(
            points[interior_idx], points[starts[span_idx]], points[ends[span_idx]]
        ).round(3)
        max_distances = np.maximum.reduceat(distances, offsets)
        farthest = np.minimum.reduceat(
            np.where(distances == max_distances[span_idx], interior_idx, len(points)),
            offsets,
        )
        split_mask = max_distances > tolerance
        keep_mask[farthest[split_mask]] = True
        starts = np.append(starts[split_mask], farthest[split_mask])
        ends = np.append(farthest[split_mask], ends[split_mask])
    return keep_mask


def _offsets(lists: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))


def simplify_lines(multi_lines: pa.Array, tolerance: float) -> pa.Array:
    """Simplify each line of a ``list<list<struct<x, y>>>`` array. Null rows stay null."""
    lines = multi_lines.flatten()
    vertices = lines.flatten()
    offsets = _offsets(lines)
    points = np.column_stack([vertices.field(axis).to_numpy() for axis in "xy"])
    keep_mask = _douglas_peucker(points, offsets[:-1], offsets[1:] - 1, tolerance)
    prefix_counts = np.append(0, np.cumsum(keep_mask))
    simplified = pa.ListArray.from_arrays(
        prefix_counts[offsets], vertices.filter(keep_mask)
    )
    return pa.ListArray.from_arrays(
        _offsets(multi_lines), simplified, mask=multi_lines.is_null()
    )


def _normalize_number(text: str) -> dict[None, str]:
    """Normalize a number to significant digits and an exponent, keyed by None so no JSON value can collide with it."""
    mantissa, _, exponent = text.lower().partition("e")
    integer_part, _, fraction = mantissa.partition(".")
    digits = (integer_part + fraction).lstrip("-0")
    power = int(exponent or 0) - len(fraction) + len(digits) - len(digits.rstrip("0"))
    return {
        None: (
            f"{'-' * text.startswith('-')}{digits.rstrip('0')}e{power}"
            if digits
            else "0"
        )
    }


def _canonicalize_text(text: str | None) -> str | None:
    if text is None or text != text.strip():
        return text
    number_parsers = {
        "parse_int": _normalize_number,
        "parse_float": _normalize_number,
        "parse_constant": int,
    }
    try:
        return "json " + ascii(
            json.loads(
                text,
                object_hook=lambda members: dict(sorted(members.items())),
                **number_parsers,
            )
        )
    except (ValueError, RecursionError):
        return "text " + text


def canonicalize_json(texts: pa.Array) -> pa.Array:
    """Canonicalize lists of strings, normalizing JSON whitespace, key order, duplicate keys and number notation."""
    canonical = pa.array(
        map(_canonicalize_text, texts.flatten().to_pylist()), pa.string()
    )
    return pa.ListArray.from_arrays(_offsets(texts), canonical, mask=texts.is_null())
