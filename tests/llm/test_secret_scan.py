"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
from functools import cache

import pytest

from orderlens.llm import guess_cost, queries
from orderlens.llm.guess_cost import GuessCostEstimator
from orderlens.llm.secret_scan import scan_secrets
from tests.llm.support import make_corpus, random_text, run_sql
from tests.support import assert_same_rows, collect_rows

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _expected_report_row(doc_id: int, text: str | None) -> tuple:
    rules = {
        "assign": (_ASSIGNMENT_PATTERN, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in rules)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def _assert_patterns_found(spark, data_dir: str, rows: list[tuple]) -> None:
    report = collect_rows(
        queries.secrets(spark, data_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert_same_rows(report, [_expected_report_row(*row) for row in rows])


def test_detects_fixed_patterns_in_random_and_edge_case_rows(spark, tmp_path):
    rng = random.Random(6)
    fragments = "Token=|API_KEY': '|passwd : |ſecret=|AKIA|ABCDEFG|0123abcd|abcdef|é|\U0001f600| |\n|=".split(
        "|"
    )
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 30)))
        for doc_id in range(1500)
    ]
    rows += [
        (-1, None),
        (None, "f" * 16),
        rows[29],
        (-2, f"{random_text(1, 200_000)} AKIA{'Z' * 14}"),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents")
    _assert_patterns_found(spark, str(tmp_path), rows)


def test_report_matches_reference_on_sample_tables(spark, sample_tables):
    _assert_patterns_found(
        spark,
        sample_tables,
        run_sql("SELECT doc_id, text FROM documents", sample_tables),
    )


def test_classifies_credential_strength_and_ignores_placeholders(spark):
    cases = {
        "é pwd = Summer2019!": [("weak", "Summer2019!")],
        'passphrase: "tR7#k q9!Zp$2x"': [("strong", "tR7#k q9!Zp$2x")],
        "db://app:qwerty1987@db.test/x": [("weak", "qwerty1987")],
        "run --password hX9v2LmQ8z now": [("strong", "hX9v2LmQ8z")],
        "Authorization: Bearer zk29Xm40pQv1": [("strong", "zk29Xm40pQv1")],
        "password=changeme pwd=xxxxxxxxxx pwd=${DB_PASSWORD} pwd=<yours>": [],
        "The password is long, and the secret stays.": [],
    }
    texts = list(cases)
    for doc_id, findings in collect_rows(
        scan_secrets(make_corpus(spark, list(enumerate(texts))))
    ):
        text = texts[doc_id]
        assert [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ] == cases[text]


def test_classifies_common_passwords_as_weak_rather_than_placeholders(spark):
    # Synthetic credentials.
    passwords = [
        "admin",
        "letmein",
        "P@ssw0rd",
        "Welcome1",
        "password",
        "0000",
        "changeme1",
    ]
    values = [
        *passwords,
        "CHANGE_ME",
        "null",
        "XXXX",
        "****",
        "your_token_here",
        "$DB_PASSWORD",
    ]
    texts = ["db://root:letmein@host", *(f"pwd: {value}" for value in values)]
    scanned = collect_rows(scan_secrets(make_corpus(spark, list(enumerate(texts)))))
    actual = [
        (finding.kind, texts[doc_id][finding.start : finding.end])
        for doc_id, findings in scanned
        for finding in findings
    ]
    assert_same_rows(
        actual, [("weak", password) for password in ["letmein", *passwords]]
    )


@pytest.mark.parametrize(
    ("password", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1999", ["word", "date"]),
        ("zxcvbnmK7K7K7K7", ["walk", "repeat"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("h%Tq8monkey", ["brute", "word"]),
        ("", []),
    ],
)
def test_min_cost_segmentation_identifies_patterns(password, kinds):
    assert [
        segment.kind for segment in GuessCostEstimator().estimate(password).segments
    ] == kinds


def test_cost_is_minimum_over_all_segmentations():
    estimator = GuessCostEstimator()
    rng = random.Random(7)
    for _ in range(200):
        password = "".join(
            rng.choices(
                ["pass", "Word", "1999", "0102", "asdf", "aa", "!", "é", "x", "7"], k=5
            )
        )
        patterns = list(estimator.patterns(password))

        @cache
        def min_cost_from(start: int) -> float:
            candidates = [
                (segment.cost, segment.end)
                for segment in patterns
                if segment.start == start
            ]
            for end in range(start + 1, len(password) + 1):
                candidates.append(
                    (sum(map(guess_cost.character_cost, password[start:end])), end)
                )
            return min(
                (
                    guess_cost.SEGMENT_COST + cost + min_cost_from(end)
                    for cost, end in candidates
                ),
                default=0,
            )

        cost, segments = estimator.estimate(password)
        assert cost == pytest.approx(min_cost_from(0))
        assert (
            "".join(password[segment.start : segment.end] for segment in segments)
            == password
        )


def test_scores_long_value_without_truncation():
    assert GuessCostEstimator().estimate("ab" * 20_000 + "Q").segments[-1][:3] == (
        "brute",
        40_000,
        40_001,
    )


def test_handles_empty_corpus(spark):
    assert scan_secrets(make_corpus(spark, [])).count() == 0
