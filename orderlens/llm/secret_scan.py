"""Detect secrets in text using fixed patterns and credential strength estimation.

The scan runs in a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from orderlens.llm.tables import select_id_and_text
from orderlens.llm.tasks import Batches, map_batches, slice_text_batches

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "weak", "strong")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

_CREDENTIAL_NAMES = "password|passwd|passphrase|pwd|secret|token|(?:api|access)[_-]?key"
_CREDENTIAL = re.compile(
    rf"""
    (?: (?:{_CREDENTIAL_NAMES}) ["']? [ \t]* (?:=>|:=|[:=]) [ \t]*
      | --password [ ]+
      | authorization: [ ]* (?:bearer|basic) [ ]+ )
    (?: "([^"\n]+)" | '([^'\n]+)' | ["']?([^\s"',;]+) )
    | ://[^\s/:@]+: ([^\s/@]+) @
    """,
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_VARIABLE = re.compile(r"\$[A-Z_]+|\$?\{.*\}|<.*>|%\w+%")
# Placeholder values for credentials that are unset, redacted or not yet filled in.
_PLACEHOLDER = re.compile(
    rf"""
    none | null | nil | true | false | redacted | example | sample | dummy | todo | change[_-]?me
    | your [_-]? (?:{_CREDENTIAL_NAMES}|key) (?:[_-]?here)?
    | x{{3,}} | \*{{3,}} | \.{{3,}}
    """,
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# Any text with a finding matches this pattern. One regex pass per batch lets most texts skip the four searches.
_PREFILTER_PATTERN = f"(?i:{_CREDENTIAL_NAMES}|authorization:)|://|AKIA|[0-9a-f]{{16}}"


class Finding(NamedTuple):
    """An end-exclusive span in code points. Scored credentials also include their guess cost and segment kinds."""

    kind: str
    start: int
    end: int
    log_guesses: float | None = None
    segments: list[str] | None = None


_FINDING_TYPE = pa.struct(
    zip(
        Finding._fields,
        [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string())],
    )
)
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


@dataclass(frozen=True)
class SecretSettings:
    """Settings for classifying credential strength.

    A credential's cost is log10 of the guesses needed by an attacker who knows the ranked ``words``. A cost of at
    least ``strong_cost`` is ``strong``. Anything lower is reported as ``weak``, however easy it is to guess.
    """

    strong_cost: float = 12.0
    words: Sequence[str] = COMMON_WORDS


def scan_secrets(
    documents: DataFrame, settings: SecretSettings = SecretSettings()
) -> DataFrame:
    """Return ``doc_id`` and a list of ``findings`` for each row, sorted by start offset and then ``KINDS`` order.

    ``assign`` is a credential name assigned a value of 12 or more key characters, ``access`` is a cloud access
    key id, and ``hex`` is 16 or more hexadecimal digits. ``weak`` and ``strong`` are credential values found in
    an assignment, a command-line flag, an authorization header or a URL; these two kinds exclude variables and
    placeholders such as ``changeme`` or ``xxxx``. Findings of different kinds may overlap.

    Rows are scanned independently, so null and duplicate ids pass through. A null or empty text has no findings.
    Empty input produces no rows.
    """
    return map_batches(
        select_id_and_text(documents),
        partial(_scan_batches, settings),
        _FINDINGS_SCHEMA,
    )


def _scan_batches(settings: SecretSettings, batches: Batches) -> Batches:
    estimator = GuessCostEstimator(settings.words)
    for batch in slice_text_batches(batches):
        findings = [[] for _ in range(len(batch))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
        ).to_pylist():
            text = batch["text"][row].as_buffer().to_pybytes().decode(errors="replace")
            row_findings = [
                *_scan_patterns(text),
                *_scan_credentials(text, estimator, settings),
            ]
            findings[row] = sorted(
                row_findings,
                key=lambda finding: (finding.start, KINDS.index(finding.kind)),
            )
        yield pa.record_batch([batch["doc_id"], findings], _FINDINGS_SCHEMA)


def _scan_patterns(text: str) -> Iterator[Finding]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Finding("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from (Finding(kind, *match.span()) for match in pattern.finditer(text))


def _scan_credentials(
    text: str, estimator: GuessCostEstimator, settings: SecretSettings
) -> Iterator[Finding]:
    for match in _CREDENTIAL.finditer(text):
        value = match[match.lastindex]
        if _VARIABLE.fullmatch(value) or _PLACEHOLDER.fullmatch(value):
            continue
        cost, segments = estimator.estimate(value)
        kind = "strong" if cost >= settings.strong_cost else "weak"
        yield Finding(
            kind,
            *match.span(match.lastindex),
            cost,
            [segment.kind for segment in segments],
        )
