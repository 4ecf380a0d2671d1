"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass over each text finds anchors: at-signs, plus signs, digits, URL schemes
and context keywords such as "IBAN". A deterministic parser then expands each anchor to the value's
boundaries and validates it. Anchors are rare in prose, so most text is only scanned by the
automaton. The job runs as a single scan with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reachcast.llm.corpus import (
    Columns,
    add_kernel_columns,
    temp_column_name,
    apply_text_edits,
)
from reachcast.llm.value_parsers import DETECTORS, PII_KINDS

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"

Span = tuple[str, int, int, bool]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each PII value's ``kind`` and ``[start, end)`` in code points.

    ``is_base`` flags email addresses, IP addresses, card numbers and phone numbers in standard
    formats, as opposed to obfuscated values or those detected by a context keyword. Spans are
    sorted by start, then kind, and can overlap only if their kinds differ. Each row's full text is
    scanned independently, even if its id is duplicated or null. Null or empty text has no spans,
    and empty input produces an empty result.
    """

    def kernel(texts: pa.Array) -> Columns:
        return {"spans": [spans for _, spans in _detect_spans(texts)]}

    return add_kernel_columns(docs, kernel, f"spans {SPANS_TYPE}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII value with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping values share one placeholder. All rows and columns are preserved, and text that is
    null or contains no PII is unchanged.
    """
    masked_col = temp_column_name()

    def kernel(texts: pa.Array) -> Columns:
        return {
            masked_col: [
                _mask_spans(text, spans) if spans else None
                for text, spans in _detect_spans(texts)
            ]
        }

    return apply_text_edits(
        add_kernel_columns(docs, kernel, f"{masked_col} string"), masked_col
    )


def _detect_spans(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    detectors_by_anchor = defaultdict(list)
    for index, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            detectors_by_anchor[anchor].append((index, detector))
    automaton = ahocorasick.Automaton()
    for anchor, detectors in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detectors))
    automaton.make_automaton()
    for text, lowercased in zip(
        texts.to_pylist(), pc.ascii_lower(texts).to_pylist(), strict=True
    ):
        yield text, _parse_at_anchors(text, automaton.iter(lowercased))


def _parse_at_anchors(text: str, anchors: Iterator[tuple]) -> list[Span]:
    """Parse the value at each anchor. Detectors skip text they already consumed, valid or not."""
    cursors = [0] * len(DETECTORS)
    spans = []
    for last_pos, (length, detectors) in anchors:
        anchor_start = last_pos + 1 - length
        for index, detector in detectors:
            min_start = cursors[index]
            if anchor_start >= min_start and (
                match := detector.parse(text, anchor_start, last_pos + 1, min_start)
            ):
                start, cursors[index], is_valid = match
                if is_valid:
                    spans.append(
                        (detector.kind, start, cursors[index], detector.is_base)
                    )
    return _deduplicate_spans(spans) if len(spans) > 1 else spans


def _deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Deduplicate overlapping spans of the same kind, preferring the standard-format match."""
    deduplicated: list[Span] = []
    for span in sorted(spans):
        kind, start, _, is_base = span
        if (
            not deduplicated
            or deduplicated[-1][0] != kind
            or deduplicated[-1][2] <= start
        ):
            deduplicated.append(span)
        elif is_base:
            deduplicated[-1] = span
    return sorted(deduplicated, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
