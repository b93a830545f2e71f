"""Secret scanning with support for multi-part credentials.

*Strong* matches are reported on their own. *Weak* matches, such as a username, a host or a high-entropy string, are
usually harmless. A weak match is reported only if a match with a complementary role occurs anywhere in the same
*scope*, which is a paragraph or a ``[section]`` of a config file.
"""

import bisect
import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from embank.functions.binding import typed_literal
from embank.llm.frames import (
    document_key,
    join_lookup,
    make_row_udf,
    temp_column_name,
    sanitize_text,
)
from embank.llm.spans import SPANS_TYPE, Span, build_mask_edits, apply_edits
from embank.session import apply_tuning_defaults
from embank.sources.scratch import stage

MIN_BITS_PER_CHARACTER = 3.5


class _Detector(NamedTuple):
    """A regex detector for one part of a credential.

    ``pattern`` must behave the same in Python and RE2. A weak match spans the last capture group, if there is one.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _looks_random(match: re.Match) -> bool:
    value = match[0]
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    has_all_char_classes = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return has_all_char_classes and entropy >= MIN_BITS_PER_CHARACTER


def _assignment_pattern(key_pattern: str, min_length: int) -> str:
    return rf"""(?i)(?:\b|_)(?:{key_pattern})["']? *[:=] *["']?([^\s"',;]{{{min_length},}})"""


_STRONG_DETECTORS = (
    _Detector(
        "assign",
        "secret",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    _Detector("access", "identifier", "AKIA[A-Z0-9]{12,}"),
    _Detector("hex", "secret", "[0-9a-f]{32,}"),
)
# When matches overlap, the detector listed first takes precedence.
_WEAK_DETECTORS = (
    _Detector("identifier", "identifier", r"://([^\s:/@]+):[^\s/@]+@"),
    _Detector("secret", "secret", r"://[^\s:/@]*:([^\s/@]+)@"),
    _Detector(
        "endpoint", "endpoint", r"""://(?:[^\s/@]*@)?([A-Za-z0-9][^\s"'<>?#,;]*)"""
    ),
    _Detector("identifier", "identifier", r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b"),
    _Detector(
        "identifier",
        "identifier",
        _assignment_pattern(
            "user(?:name)?|login|(?:u|client|account|app|key|user)[_ -]?id", 3
        ),
    ),
    _Detector(
        "secret",
        "secret",
        _assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:api|access)[_-]?key", 4
        ),
    ),
    _Detector(
        "endpoint", "endpoint", _assignment_pattern("host(?:name)?|server|endpoint", 3)
    ),
    _Detector("secret", "random", "[A-Za-z0-9+/_-]{20,}={0,2}", _looks_random),
)
# Roles that confirm a weak match. URLs appear near high-entropy strings too often to count as confirmation.
_CONFIRMED_BY = {
    "identifier": ["secret", "random"],
    "secret": ["identifier", "endpoint"],
    "random": ["identifier"],
    "endpoint": ["secret"],
}
STRONG_KINDS = tuple(detector.kind for detector in _STRONG_DETECTORS)

_KINDS = tuple(
    dict.fromkeys(detector.kind for detector in _STRONG_DETECTORS + _WEAK_DETECTORS)
)
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]+\])")
_MATCHES_TYPE = (
    "array<struct<kind: string, role: string, scope: int, start: int, end: int>>"
)


def _run_detectors(text: str, detectors: list[_Detector]) -> list[tuple]:
    """Return all detector matches, dropping weak matches that overlap an earlier match.

    Named secrets are the exception: any portion past the earlier match is kept, as for a password with punctuation.
    """
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    matches, is_covered = [], bytearray(len(text))
    for kind, role, pattern, accepts in detectors:
        for match in filter(accepts, re.finditer(pattern, text, re.ASCII)):
            start, end = match.span(0 if kind in STRONG_KINDS else match.lastindex or 0)
            if kind == role == "secret":
                start = max(start, is_covered.rfind(1, start, end) + 1)
            if kind in STRONG_KINDS or (start < end and not any(is_covered[start:end])):
                matches.append(
                    (kind, role, bisect.bisect(scope_ends, start), start, end)
                )
                is_covered[start:end] = b"\1" * (end - start)
    return matches


def _scan() -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    @arrow_udf(_MATCHES_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with RE2: it cannot return all match positions, but rules out most texts much faster than Python.
        candidates = [[] for _ in range(len(texts))]
        for detector in _STRONG_DETECTORS + _WEAK_DETECTORS:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            ).to_pylist():
                candidates[row].append(detector)
        matches = [
            _run_detectors(text.as_py(), detectors) if detectors else []
            for text, detectors in zip(texts, candidates)
        ]
        return pa.array(matches, arrow_type)

    return scan(sanitize_text())


def _confirm_weak_matches(matches: DataFrame, max_gap: int | None) -> DataFrame:
    """Return weak matches with a complementary match in the same scope, and within ``max_gap`` characters if set.

    The range join is implemented as an equi-join on position bins. Matches whose padded ranges overlap a bin are first
    aggregated to their outermost bounds per role. This is lossless, because a match that starts or ends inside a bin is
    within ``max_gap`` of the entire bin.
    """
    confirming_roles = typed_literal(_CONFIRMED_BY, "map<string,array<string>>")[
        col("role")
    ]
    weak_matches = matches.where(~col("kind").isin(*STRONG_KINDS)).withColumn(
        "role", explode(confirming_roles)
    )
    if max_gap is None:
        return weak_matches.join(
            matches.select("key", "scope", "role").distinct(), ["key", "scope", "role"]
        )
    bin_width = max_gap + 1

    def explode_bins(padding: int) -> Column:
        first = floor((col("start") - padding) / bin_width)
        last = floor((col("end") + padding) / bin_width)
        return explode(sequence(first, last))

    join_keys = ["key", "scope", "bin", "role"]
    binned = matches.withColumn("bin", explode_bins(max_gap))
    starts_after_bin = col("start") >= (col("bin") + 1) * bin_width
    bounds = binned.groupBy(*join_keys).agg(
        F.max(when(~starts_after_bin, col("end") + max_gap)).alias("reached_until"),
        F.min(when(starts_after_bin, col("start") - max_gap)).alias("reached_from"),
    )
    joined = weak_matches.withColumn("bin", explode_bins(0)).join(bounds, join_keys)
    return joined.where(
        (col("start") <= col("reached_until")) | (col("end") >= col("reached_from"))
    )


def find_secrets(docs: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Add the ``spans`` of detected credentials to ``docs(doc_id, text, ...)``, ordered by position and then by kind.

    The kinds ``assign``, ``access`` and ``hex`` are always reported, and may overlap. The kinds ``identifier``,
    ``secret`` and ``endpoint`` are reported if their scope contains a complementary match at any distance. Set
    ``max_gap`` to limit that distance in characters.

    Texts are scanned in full; null or empty text has no spans. Matches from different texts are never linked, even if
    their ids are null or equal. Returns one row per input row, so empty input gives empty output. An existing ``spans``
    column is overwritten.
    """
    apply_tuning_defaults(docs.sparkSession)
    scanned = docs.select(document_key().alias("key"), inline_outer(_scan()))
    matches = stage(scanned.where(isnotnull("kind")).distinct())
    kind_order = array_position(lit(list(_KINDS)), col("kind"))
    entry = struct(
        "start", kind_order.alias("order"), struct(*Span._fields).alias("span")
    ).alias("entry")
    strong_matches = matches.where(col("kind").isin(*STRONG_KINDS)).select("key", entry)
    findings = strong_matches.union(
        _confirm_weak_matches(matches, max_gap).select("key", entry)
    )
    spans_by_doc = findings.groupBy("key").agg(sort_array(collect_set("entry"))["span"])
    key_col = temp_column_name()
    spans_col = temp_column_name()
    joined = join_lookup(
        docs.withColumn(key_col, document_key()), col(key_col), spans_by_doc, spans_col
    )
    return joined.withColumn(
        "spans", coalesce(spans_col, array().cast(SPANS_TYPE))
    ).drop(key_col, spans_col)


def redact_secrets(docs: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Run :func:`find_secrets` and add ``redacted``, the text with each span replaced by the name of its kind."""
    redact = make_row_udf(
        lambda text, spans: apply_edits(
            text, build_mask_edits(Span(**span) for span in spans)
        ),
        "string",
    )
    redacted = when(isnotnull("text"), redact(sanitize_text(), "spans"))
    return find_secrets(docs, max_gap).withColumn("redacted", redacted)
