"""Detect credentials in text by regex patterns and Shannon entropy, using only built-in Spark functions.

Each row is scanned independently, so no shuffle is needed. Span offsets are in code points.
"""

import math
import re
import string
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind_once
from scoreloom.llm.documents import sanitize_text, replace_text
from scoreloom.llm.spans import (
    merge_overlapping_spans,
    slice_outside_spans,
    prefix_scan,
)


class SecretPattern(NamedTuple):
    """A regex rule. The secret is capture `group`, which must end the match and have at least `shortest` characters."""

    kind: str
    regex: str
    group: int = 0
    shortest: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule. A run from this ASCII alphabet is flagged if any `window`-length slice reaches `bits` per character."""

    alphabet: str
    window: int
    bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# Hex, Base32 and Base64 (standard and URL-safe). Each threshold is about two standard deviations below the mean
# entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + "234567", 20, 3.4),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.75),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Words, numbers and camel-case names, alone or joined into paths and identifiers.
    r"^[-_/+]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++[0-9]*+|[A-Z]++[0-9]*+|[a-z]?[0-9]++|[a-z])(?:[-_/+]++|$))++$",
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Subresource integrity hashes.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567",
)

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
_SECRET_KINDS = (*(pattern.kind for pattern in PATTERNS), "entropy")
_ASCII_CODES = 128
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secret_spans(
    text: Column | str = "text",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return an array of `(kind, start, stop)`, sorted by start and then by kind in `PATTERNS` order, with "entropy" last.

    A candidate is flagged if it contains a high-entropy run of any character class, so a prefix such as `key_` cannot
    hide a hex key behind the higher Base64 threshold. The regexes in `allow_list` suppress entropy candidates and runs,
    but never pattern matches. Spans of different kinds may overlap. Null and empty texts produce no spans.

    A span covers only the secret. With `whole_matches`, it covers the full regex match, including a prefix like `token=`.
    """

    def is_not_allowlisted(value: Column) -> Column:
        return ~_any_of(value.rlike(regex) for regex in allow_list)

    def has_high_entropy_run(
        candidate: Column, alphabet: str, window: int, min_entropy: float
    ) -> Column:
        runs = F.regexp_extract_all(
            candidate, F.lit(f"[{re.escape(alphabet)}]{{{window},}}+"), 0
        )
        return F.exists(
            runs,
            lambda run: is_not_allowlisted(run)
            & (max_window_entropy(run, window, enough=min_entropy) >= min_entropy),
        )

    def is_likely_secret(candidate: Column) -> Column:
        return is_not_allowlisted(candidate) & _any_of(
            has_high_entropy_run(candidate, *char_class) for char_class in classes
        )

    def scan(text: Column) -> Column:
        findings = [
            _find_pattern_matches(text, pattern, whole_matches) for pattern in PATTERNS
        ]
        candidates = _find_pattern_matches(
            text, SecretPattern("entropy", _CANDIDATE_PATTERN)
        )
        findings.append(
            F.filter(
                candidates,
                lambda match: bind_once(
                    F.btrim(match["value"], F.lit("=")), is_likely_secret
                ),
            )
        )
        return F.transform(
            F.sort_array(F.concat(*findings)),
            lambda match: match.dropFields("rank", "value"),
        )

    return bind_once(sanitize_text(text), scan)


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]", **options) -> DataFrame:
    """Replace each secret with `marker`, keeping all rows and columns. Nulls and texts without secrets are unchanged."""

    def redact_spans(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slices can be taken by offset. UTF-8 would need a scan from the start of the text.
        slices = bind_once(
            F.encode(sanitize_text(), "UTF-32"),
            lambda encoded: slice_outside_spans(encoded, spans, unit=4),
        )
        decoded = F.transform(
            slices,
            lambda chunk: F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32"),
        )
        return F.array_join(decoded, marker)

    def redact_text(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, bind_once(merge_overlapping_spans(spans), redact_spans)
        ).otherwise(F.col("text"))

    return replace_text(docs, bind_once(find_secret_spans(**options), redact_text))


def max_window_entropy(run: Column, window: int, enough: float = math.inf) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive ASCII characters; null if too short.

    Given character counts `c`, a window's entropy is `log2(window) - sum(c * log2(c)) / window`. Sliding the window
    changes only two counts, so the sum is updated incrementally. The counts are stored as the bytes of one binary value,
    indexed by character code. The scan stops early once the entropy reaches `enough` bits.
    """
    if not 0 < window < _ASCII_CODES:
        raise ValueError(f"a window has from 1 to {_ASCII_CODES - 1} characters")
    entropy_terms = F.lit(
        [count * math.log2(max(count, 1)) for count in range(window + 1)]
    )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = F.overlay(
                state["counts"], F.char(count + delta).cast("binary"), code + 1
            )
            total = state["total"] + entropy_terms[count + delta] - entropy_terms[count]
            return F.struct(
                counts.alias("counts"),
                total.alias("total"),
                state["peak"].alias("peak"),
            )

        return bind_once(_byte_at(state["counts"], code), apply_delta)

    def compute_peak_entropy(codes: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            def update_peak(new_state: Column) -> Column:
                entropy = math.log2(window) - new_state["total"] / window
                return new_state.withField(
                    "peak",
                    F.when(
                        position >= window - 1, F.greatest(new_state["peak"], entropy)
                    ),
                )

            after_eviction = F.when(
                position >= window,
                update_count(state, _byte_at(codes, position - window), -1),
            ).otherwise(state)
            next_state = bind_once(
                bind_once(
                    after_eviction,
                    lambda s: update_count(s, _byte_at(codes, position), 1),
                ),
                update_peak,
            )
            return F.when(state["peak"] >= enough, state).otherwise(next_state)

        counts = F.lit(bytes(_ASCII_CODES)).alias("counts")
        initial_state = F.struct(
            counts, F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("peak")
        )
        positions = F.when(
            F.length(codes) >= window, F.sequence(F.lit(0), F.length(codes) - 1)
        )
        return F.aggregate(positions, initial_state, slide_window)["peak"]

    return bind_once(run.cast("binary"), compute_peak_entropy)


def _byte_at(data: Column, index: Column) -> Column:
    return F.ascii(F.substring(data, index + 1, 1).cast("string"))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _find_pattern_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return the leftmost non-overlapping matches. Offsets are derived from the cumulative match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern.regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        stops = prefix_scan(
            F.slice(lengths, 1, F.size(matches)), lambda acc, x: acc + x
        )
        values = (
            F.regexp_extract_all(text, F.lit(pattern.regex), pattern.group)
            if pattern.group
            else matches
        )
        captures = F.zip_with(
            values,
            matches,
            lambda value, match: F.struct(value.alias("value"), match.alias("match")),
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(captures, stops, build_finding)
        ).otherwise(F.array())

    def build_finding(capture: Column, stop: Column) -> Column:
        kind_fields = F.lit(_SECRET_KINDS.index(pattern.kind)).alias("rank"), F.lit(
            pattern.kind
        ).alias("kind")
        start = stop - F.length(capture["match" if whole_matches else "value"])
        return F.struct(
            start.alias("start"),
            *kind_fields,
            stop.alias("stop"),
            capture["value"].alias("value"),
        )

    matches = bind_once(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches
    )
    return F.filter(matches, lambda match: F.length(match["value"]) >= pattern.shortest)
