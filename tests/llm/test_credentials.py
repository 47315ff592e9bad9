"""Tests for secret scanning. All keys, passwords and hosts are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from salesmart.llm.credentials import find_secrets, scan_secrets
from salesmart.llm.queries import secret_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    write_corpus,
)
from tests.support import assert_rows_equal

FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_TOKEN = "Zm9vQmFyMTIzbm90UmVhbEtleTk4Nw"
FRAGMENTS = [
    "toKen",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "\n",
    "abc",
    "0" * 11,
    "AKIA",
    "😀",
]


def extract_secrets(text: str) -> list[tuple]:
    return [
        (finding.kind, text[finding.start : finding.end], finding.credential)
        for finding in find_secrets(text)
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=1_000)
@given(
    some.lists(some.sampled_from([*FRAGMENTS, "token=", "user="]), max_size=14).map(
        "".join
    )
)
def test_strong_findings_equal_regex_matches_meeting_min_length(text):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = [
        (
            "assign",
            rf"""(?ai)(?:{key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    expected = [
        (kind, *match.span())
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    strong_spans = [
        (finding.kind, finding.start, finding.end)
        for finding in find_secrets(text)
        if finding.strong
    ]
    assert strong_spans == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    "text",
    [
        f"the id {HIGH_ENTROPY_TOKEN} and pwd=abc",
        "user=ana at https://db.example.org/path",
        f"user=ana\n \n{HIGH_ENTROPY_TOKEN}",
        f"user=ana{' ' * 201}{HIGH_ENTROPY_TOKEN}",
        f"client_id={HIGH_ENTROPY_TOKEN}",
        "user=ana averyveryverylongordinaryword",
    ],
)
def test_ignores_weak_candidates_without_nearby_counterpart(text):
    assert extract_secrets(text) == []


def test_groups_nearby_findings_into_credentials():
    text = f"{FAKE_AWS_ACCESS_KEY}{' ' * 200}{HIGH_ENTROPY_TOKEN}\n\nmysql://ana:pw1@db.example.org:3306/x\n\ntoken=abcdef"
    assert extract_secrets(text) == [
        ("access", FAKE_AWS_ACCESS_KEY, 1),
        ("opaque", HIGH_ENTROPY_TOKEN, 1),
        ("url_user", "ana", 2),
        ("url_password", "pw1", 2),
        ("url_host", "db.example.org:3306", 2),
        ("assign", "token=abcdef", None),
    ]
    kinds = [
        kind
        for kind, *_ in extract_secrets(
            "host: db.example.org\nuser: ana\npassword: a!b"
        )
    ]
    assert kinds == ["host", "login", "loose_assign"]


def test_scans_full_text_and_finds_nothing_in_edge_cases(spark):
    texts = [
        f"{generate_prose(1, 100_000)} login=ana {HIGH_ENTROPY_TOKEN}",
        "user=a pwd=b " * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = scan_secrets(create_documents_df(spark, texts), column="score")
    expected_counts = [2, 40_000] + [0] * len(EDGE_CASE_TEXTS)
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "size(score)"), enumerate(expected_counts)
    )


def test_span_offsets_are_in_code_points(spark, tmp_path):
    rows = [(1, f"😀 Token: '{'ab' * 12}' user=ana")] * 2 + [(None, None)]
    strong_spans = "assign:2:34,hex:10:34"
    expected = [
        (
            1,
            1,
            0,
            1,
            sha256(strong_spans.encode()).hexdigest(),
            f"{strong_spans},login:36:44",
        )
    ] * 2
    expected.append((None, 0, 0, 0, sha256().hexdigest(), ""))
    assert_rows_equal(
        secret_spans(spark, write_corpus(tmp_path, {"documents": rows})), expected
    )
