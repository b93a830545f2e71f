"""Helpers for comparing DataFrame rows with expected rows, ignoring row order."""

import json
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

from tests.brute_force.values import INVALID, parse_json

# String columns canonicalized before comparison so that equivalent JSON compares equal.
JSON_COLUMNS = {"value", "old_value", "new_value", "observations", "prdebut", "nombre"}


def collect_rows(df):
    """Collect rows as tuples. Timestamps are in UTC regardless of the system time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def canonical_json(text):
    if parse_json(text) is INVALID or text != text.strip():
        return text
    parsed = json.loads(text, parse_int=Decimal, parse_float=Decimal)
    return json.dumps(
        parsed,
        sort_keys=True,
        default=lambda number: {"number": number.as_integer_ratio()},
    )


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _sort_rows(row_counts):
    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(row_counts.elements(), key=sort_key)


def assert_same_rows(columns, actual, expected):
    def to_multiset(rows):
        return Counter(
            tuple(
                canonical_json(v) if name in JSON_COLUMNS else v
                for name, v in zip(columns, row, strict=True)
            )
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = _sort_rows(actual - expected)
    missing = _sort_rows(expected - actual)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_rows(df, expected):
    assert_same_rows(df.columns, collect_rows(df), expected)


def list_data_files(root, pattern="**"):
    """List data files in matching directories. Spark writes unique file names, so a matching name means no rewrite."""
    return {
        str(file.relative_to(root)) for file in Path(root).glob(f"{pattern}/part-*")
    }


def list_rewritten_folders(previous_files, root, pattern="**"):
    return sorted(
        {
            file.rpartition("/")[0]
            for file in previous_files ^ list_data_files(root, pattern)
        }
    )
