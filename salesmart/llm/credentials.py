"""Detecting secrets and their associated credential parts in text.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are
always reported. A username, host or high-entropy string is usually harmless on its own, so these
weak candidates are reported only when a secret and another part occur close together.
"""

import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from salesmart.llm.batches import map_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, part: string, strong: boolean, start: long, end: long,"
    " credential: int>>"
)
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


class DetectionRule(NamedTuple):
    """A regex rule that extracts ``group`` from each non-overlapping match passing ``accepts``."""

    kind: str
    part: str
    pattern: str
    strong: bool = False
    group: int = 0
    accepts: Callable[[re.Match], bool] = bool


def _build_assignment_pattern(
    key_pattern: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


def _has_high_entropy(match: re.Match) -> bool:
    token = match[0]
    probabilities = [count / len(token) for count in Counter(token).values()]
    has_all_classes = all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and -sum(p * math.log2(p) for p in probabilities) >= 3.5


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_URL_CREDENTIALS = r"://([^\s:/@]+):([^\s/@]+)@"

# In order of precedence: a weak candidate that overlaps an earlier one is dropped as a duplicate.
RULES = (
    DetectionRule(
        "assign",
        SECRET,
        _build_assignment_pattern(_SECRET_NAMES),
        True,
        accepts=lambda m: len(m[1]) >= 6,
    ),
    DetectionRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    DetectionRule("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    DetectionRule("url_user", IDENTIFIER, _URL_CREDENTIALS, group=1),
    DetectionRule("url_password", SECRET, _URL_CREDENTIALS, group=2),
    DetectionRule(
        "url_host", ENDPOINT, r"://(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)", group=1
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        _build_assignment_pattern("host(?:name)?|server|endpoint", r"[\w.:-]*\w"),
    ),
    DetectionRule(
        "login",
        IDENTIFIER,
        _build_assignment_pattern("user(?:_?name)?|login|(?:client|account|key)_?id"),
    ),
    DetectionRule(
        "loose_assign",
        SECRET,
        _build_assignment_pattern(rf"{_SECRET_NAMES}|pwd|\bpass", r"""[^\s"',;]+"""),
    ),
    DetectionRule(
        "opaque", SECRET, "[A-Za-z0-9+/_-]{20,}={0,2}", accepts=_has_high_entropy
    ),
)


class Finding(NamedTuple):
    kind: str
    part: str
    strong: bool
    start: int
    end: int
    credential: int | None = None


def scan_secrets(
    documents: DataFrame, max_gap: int = 200, column: str = "findings"
) -> DataFrame:
    """Add or replace an array column with the :func:`find_secrets` results for each full ``text``.

    Rows are scanned independently, with no shuffle. A null or empty text has no findings.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))
    # Weak secrets alone are never reported, so a text without any other candidate is skipped.
    prefilter = "|".join(
        rule.pattern for rule in RULES if rule.strong or rule.part != SECRET
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            findings[row] = find_secrets(texts[row].as_py(), max_gap)
        return pa.array(findings, arrow_type)

    return documents.withColumn(column, map_texts(scan_batch, "text", _FINDINGS_SCHEMA))


def find_secrets(text: str, max_gap: int = 200) -> list[Finding]:
    """Return strong candidates and linked weak ones, sorted by start and then by ``RULES`` order.

    A secret is linked to each identifier and endpoint within ``max_gap`` characters in the same
    paragraph. Consecutive linked findings within that distance share a 1-based ``credential`` ID;
    unlinked strong findings have none. Offsets are in code points, end exclusive.
    """
    candidates = _find_candidates(text)
    if not candidates:
        return []
    spans = np.array([(candidate.start, candidate.end) for candidate in candidates])
    # Shift paragraphs more than max_gap apart so that the join never matches across them.
    paragraph_breaks = [match.start() for match in _BLANK_LINE.finditer(text)]
    spans += np.searchsorted(paragraph_breaks, spans[:, :1]) * (max_gap + 1)

    is_secret = np.array([candidate.part == SECRET for candidate in candidates])
    near_secret, near_other = (
        _has_nearby_span(spans, spans[mask], max_gap)
        for mask in (is_secret, ~is_secret)
    )
    linked_mask = np.where(is_secret, near_other, near_secret)
    findings = []
    credential_id = 0
    group_limit = -math.inf
    for candidate, (start, end), is_linked in zip(
        candidates, spans.tolist(), linked_mask
    ):
        if is_linked:
            credential_id += start > group_limit
            group_limit = max(group_limit, end + max_gap)
            findings.append(candidate._replace(credential=credential_id))
        elif candidate.strong:
            findings.append(candidate)
    return findings


def _find_candidates(text: str) -> list[Finding]:
    candidates = []
    covered = np.zeros(len(text), bool)
    for rule in RULES:
        for match in filter(rule.accepts, re.finditer(rule.pattern, text, re.ASCII)):
            start, end = match.span(rule.group)
            if rule.strong or not covered[start:end].any():
                covered[start:end] = True
                candidates.append(
                    Finding(rule.kind, rule.part, rule.strong, start, end)
                )
    return sorted(candidates, key=lambda finding: finding.start)


def _has_nearby_span(spans: np.ndarray, others: np.ndarray, max_gap: int) -> np.ndarray:
    """Flag spans within ``max_gap`` of any of ``others``, using a sort-based interval semi-join."""
    n_started = np.searchsorted(np.sort(others[:, 0]), spans[:, 1] + max_gap, "right")
    n_ended = np.searchsorted(np.sort(others[:, 1]), spans[:, 0] - max_gap)
    return n_started > n_ended
