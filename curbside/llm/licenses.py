"""License detection using prioritized regex signature rules with a keyword prefilter."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.tasks import Columns, text_bytes, with_computed_columns
from curbside.llm.texts import ALPHANUMERIC, Texts, Words

_COMMON_PARTS = {
    "{license}": "licen[cs]e",
    "{v}": "(version |ver |v ?)?",
    "{later}": "or (at your option )?(any )?(later|newer|higher)( version)?",
    "{under}": "(licen[cs]ed|released|distributed|available|published) under"
    "( the)?( terms of the)?",
}
_KEYWORD = re.compile(r"<(\w+)>")
_SCHEMA = """n_words long, detections array<struct<label: string, signature: string,
    priority: int, start: long, end: long, suppressed: boolean>>"""


@dataclass(frozen=True)
class Rule:
    """A license detection rule. See `license_rules.txt` for the signature syntax."""

    label: str
    priority: int
    signature: str

    @property
    def keywords(self) -> list[str]:
        """The keywords that every match must contain."""
        return _KEYWORD.findall(self.signature)

    @property
    def expression(self) -> str:
        """The rule's regex. Expects text with a single space before and after each word."""
        expression = _KEYWORD.sub(r"\1", self.signature)
        for placeholder, pattern in _COMMON_PARTS.items():
            expression = expression.replace(placeholder, pattern)
        return f" (?:{expression})(?= )"


class Detection(NamedTuple):
    """A match of the rule at index `number` over the word span `[start, end)`."""

    start: int
    end: int
    number: int


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse one `label priority signature` rule per line, skipping blank lines and # comments."""
    lines = [
        line
        for line in map(str.strip, rules_text.splitlines())
        if line and line[0] != "#"
    ]
    fields = (line.split(maxsplit=2) for line in lines)
    return [
        Rule(label, int(priority), signature) for label, priority, signature in fields
    ]


def default_rules() -> list[Rule]:
    """Load the bundled rules from `license_rules.txt`."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Detect licenses, adding `n_words`, `detections`, `licenses` and `confidence` columns.

    Words are alphanumeric runs, with ASCII letters lowercased. `detections` lists every match in
    text order with its rule, its half-open word span, and whether an overlapping match `suppressed`
    it (see `resolve_overlaps`). `licenses` holds the sorted distinct labels of the unsuppressed
    matches, and `confidence` is their highest priority divided by 100.

    Each row is scanned independently and in full, with no shuffle. Null or empty text has zero
    words and, like any text without a match, gets empty arrays and a confidence of 0.
    Empty input returns no rows. Input columns are preserved unless an output has the same name.
    """
    scanner = _LicenseScanner(default_rules() if rules is None else rules)
    unsuppressed = F.expr("filter(detections, found -> NOT found.suppressed)")
    return with_computed_columns(docs, text_bytes(), scanner.scan, _SCHEMA).withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(unsuppressed["label"])),
            "confidence": F.coalesce(
                F.array_max(unsuppressed["priority"]) / 100, F.lit(0.0)
            ),
        }
    )


def resolve_overlaps(
    detections: Iterable[Detection], rules: Sequence[Rule]
) -> set[Detection]:
    """Select detections so that each word belongs to at most one.

    A detection contained in a longer one is dropped, e.g. "cc by" inside "cc by nc". Remaining
    overlaps are resolved by highest priority, then rule order, then earliest position.
    """
    outermost, outer_span = [], (0, 0)
    for detection in sorted(detections, key=lambda d: (d.start, -d.end)):
        if detection.end > outer_span[1]:
            outer_span = detection.start, detection.end
        if (detection.start, detection.end) == outer_span:
            outermost.append(detection)
    selected, covered_words = set(), set()
    for detection in sorted(
        outermost, key=lambda d: (-rules[d.number].priority, d.number)
    ):
        if covered_words.isdisjoint(span := range(detection.start, detection.end)):
            selected.add(detection)
            covered_words.update(span)
    return selected


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._expressions = [rule.expression for rule in rules]
        keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
        self._keywords = pa.array(keywords, pa.large_binary())
        self._gates = [
            [keywords.index(keyword) for keyword in rule.keywords] for rule in rules
        ]

    def scan(self, column: pa.Array) -> Columns:
        words = Texts.of(column, lower=True).words(ALPHANUMERIC)
        is_candidate = self._open_gates(words)
        detections = [[] for _ in range(len(column))]
        for row in np.flatnonzero(is_candidate.any(axis=0)):
            hits = sorted(
                self._matches(words, row, np.flatnonzero(is_candidate[:, row]).tolist())
            )
            selected = resolve_overlaps(hits, self._rules)
            detections[row] = [
                vars(self._rules[hit.number])
                | hit._asdict()
                | {"suppressed": hit not in selected}
                for hit in hits
            ]
        return {"n_words": words.counts, "detections": detections}

    def _open_gates(self, words: Words) -> np.ndarray:
        """Return a (rule, text) prefilter mask, true where the text has all the rule's keywords."""
        keyword_ids = (
            pc.index_in(words.column(), self._keywords).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(keyword_ids >= 0)
        has_keyword = np.zeros((len(self._keywords), len(words.texts)), bool)
        has_keyword[keyword_ids[hits], words.rows[hits]] = True
        is_candidate = [
            has_keyword[required_ids].all(axis=0) for required_ids in self._gates
        ]
        return np.reshape(is_candidate, (len(self._gates), len(words.texts)))

    def _matches(
        self, words: Words, row: int, rule_indices: list[int]
    ) -> Iterable[Detection]:
        row_slice = slice(words.offsets[row], words.offsets[row + 1])
        row_words = words.texts.slices(words.starts[row_slice], words.ends[row_slice])
        text = b" ".join([b"", *row_words, b""]).decode(errors="replace")
        for rule_index in rule_indices:
            search = re.compile(self._expressions[rule_index]).search
            start, position = -1, 0
            while match := search(text, position):
                start += text.count(" ", position, match.start() + 1)
                position = match.start() + 1
                yield Detection(start, start + match[0].count(" "), rule_index)
