"""Detect and redact credentials using only DataFrame functions, without a shuffle.

Three regex patterns detect secrets with a known format. Others are detected by entropy: a window slides over every
long run of one character class, and its Shannon entropy is updated from the counts of the entering and leaving
characters. Runs that match the allow list or look like natural language (see ``gibberish``) are not flagged.

Prose has few long runs of such characters, so one pass extracts them as candidates and the detectors scan only those.
"""

from collections.abc import Callable, Sequence
from math import inf, log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    least,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shelfwork.llm.gibberish import is_gibberish


class SecretPattern(NamedTuple):
    """Matches of ``pattern`` are secrets if their ``group`` has at least ``min_length`` characters.

    A pattern whose matches can extend beyond a candidate has a ``clue``: a cheap prefilter regex that matches within
    each of its secrets. Texts that pass the prefilter are scanned in full.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    clue: str | None = None


class CharacterClass(NamedTuple):
    """A run of ``alphabet`` is a secret if any ``window`` of it has at least ``min_bits`` of entropy per character."""

    alphabet: str
    window: int
    min_bits: float


# An assignment to a name that suggests a credential, a cloud access key id, and a long hexadecimal number.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        clue=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
SECRET_KINDS = (*(secret_pattern.kind for secret_pattern in SECRET_PATTERNS), "entropy")

# The standard and URL-safe Base64 alphabets combined.
BASE64 = ascii_letters + digits + "+/_-"

# Random keys from a smaller alphabet repeat more characters. The single-case classes cover lowercase and uppercase
# base32, so their threshold is chosen for a 32-character alphabet.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 24, 3.0),
    CharacterClass(ascii_lowercase + digits, 20, 3.2),
    CharacterClass(ascii_uppercase + digits, 20, 3.2),
    CharacterClass(BASE64, 20, 3.5),
)

# Every match of a pattern without a prefilter (``clue``) is a run of at least this many ``BASE64`` characters.
MIN_PATTERN_MATCH_LENGTH = 16

# Common false positives of the entropy check: words and names, numbers, UUIDs, lowercase paths and slugs,
# integrity checksums, placeholders, and alphabet sequences.
ALLOW_LIST = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^(?!.*([a-z][0-9]|[0-9][a-z]))[a-z0-9/_-]*$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)abcdefgh|01234567",
)

REDACTED = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<start: long, rank: int, end: long>>"


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` (kind, start, end) of the secrets in its ``text``.

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by start, then in
    ``SECRET_KINDS`` order; spans of different kinds may overlap. A run that matches ``allow_list`` or looks like
    natural language produces no entropy span, but secrets found by ``SECRET_PATTERNS`` are always reported.

    Rows are processed independently, so null ids and duplicates pass through, and empty input gives empty output. A
    null or empty text has no spans. Texts are never truncated, and other columns are ignored regardless of name.
    """
    return docs.select(
        "doc_id", secret_spans(col("text"), classes, allow_list).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = REDACTED,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each region of text that ``scan_secrets`` flags with ``marker``. Null texts stay null."""
    text = col("text")
    redacted = _let(
        secret_spans(text, classes, allow_list),
        lambda spans: when(
            size(spans) > 0, array_join(_split_around_spans(text, spans), marker)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Build the array column of spans described in ``scan_secrets``."""
    text = coalesce(text, lit(""))
    alphabet = BASE64 + "".join(char_class.alphabet for char_class in classes)
    run_regex = _run_pattern(
        alphabet,
        min([MIN_PATTERN_MATCH_LENGTH, *(char_class.window for char_class in classes)]),
    )

    def find_spans(candidates: Column) -> Column:
        spans = (
            _pattern_spans(text, candidates, secret_pattern)
            for secret_pattern in SECRET_PATTERNS
        )
        return concat(
            *spans,
            *(
                _entropy_spans(text, candidates, char_class, allow_list)
                for char_class in classes
            ),
        )

    return transform(
        sort_array(_let(regexp_extract_all(text, lit(run_regex), 0), find_spans)),
        lambda span: _struct(
            kind=lit(list(SECRET_KINDS))[span.rank], start=span.start, end=span.end
        ),
    ).transform(_deduplicate_sorted)


def peak_entropy(
    run: Column, alphabet: str, window: int, threshold: float = inf
) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of at least ``window`` characters.

    With S the sum of n * log2(n) over the window's character counts, the entropy is log2(window) - S / window.
    Each step changes two counts by one, so S is updated with two table lookups. Counting stops early after the first
    window whose entropy reaches ``threshold``.
    """
    terms = [n * log2(max(n, 1)) for n in range(window + 1)]
    deltas = lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def slide_window(acc: Column, step: Column) -> Column:
        entering = step.entering
        leaving = step.leaving
        is_full = step.leaving >= 0
        counts = transform(
            acc.counts,
            lambda n, code: when(code == entering, n + 1)
            .when(code == leaving, n - 1)
            .otherwise(n),
        )
        decrement = when(is_full, deltas[acc.counts[leaving] - 1]).otherwise(0.0)
        total = acc.total + deltas[acc.counts[entering]] - decrement
        updated = _struct(
            counts=counts, total=total, least=least(acc.least, when(is_full, acc.total))
        )
        return when(
            (log2(window) - acc.least / window >= threshold) | (entering == leaving),
            acc,
        ).otherwise(updated)

    def build_steps(codes: Column) -> Column:
        lagged = F.slice(concat(array_repeat(lit(-1), window), codes), 1, size(codes))
        return zip_with(
            codes, lagged, lambda new, old: _struct(entering=new, leaving=old)
        )

    codes = transform(
        split(run, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    initial = _struct(
        counts=array_repeat(lit(0), len(alphabet)), total=lit(0.0), least=lit(terms[-1])
    )
    min_total = aggregate(
        _let(codes, build_steps),
        initial,
        slide_window,
        lambda acc: least(acc.least, acc.total),
    )
    return log2(window) - min_total / window


def _pattern_spans(text: Column, candidates: Column, spec: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, spec.pattern, spec.group)) >= spec.min_length
        )

    if spec.clue:
        candidates = when(text.rlike(spec.clue), array(text)).otherwise(array())
    return _matching_spans(text, candidates, spec.kind, spec.pattern, meets_min_length)


def _entropy_spans(
    text: Column,
    candidates: Column,
    char_class: CharacterClass,
    allow_list: Sequence[str],
) -> Column:
    def is_secret(run: Column) -> Column:
        is_allowed = array_contains(
            array(lit(False), *(run.rlike(pattern) for pattern in allow_list)), True
        )
        is_random = (
            peak_entropy(
                run, char_class.alphabet, char_class.window, char_class.min_bits
            )
            >= char_class.min_bits
        )
        return when(is_allowed, False).otherwise(is_random & is_gibberish(run))

    return _matching_spans(
        text,
        candidates,
        "entropy",
        _run_pattern(char_class.alphabet, char_class.window),
        is_secret,
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex for maximal runs. Explicitly listed characters use a table lookup; ranges are tested in turn."""
    char_set = (
        "["
        + "".join(rf"\x{{{ord(character):x}}}" for character in sorted(set(alphabet)))
        + "]"
    )
    return f"(?<!{char_set}){char_set}{{{min_length},}}"


def _matching_spans(
    text: Column,
    candidates: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Offsets are computed from the lengths of matches and gaps. ``candidates`` must be substrings of ``text``, in order,
    that contain all its matches.
    """

    def to_span(match: Column, end: Column) -> Column:
        return when(
            match.accepted,
            _struct(
                start=end - match.length, rank=lit(SECRET_KINDS.index(kind)), end=end
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _let(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + match.length),
            _cumulative_sums,
        )
        spans = array_compact(zip_with(matches, ends, to_span))
        return when(array_contains(matches.accepted, True), spans).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    evaluated_matches = transform(
        flatten(
            transform(
                candidates,
                lambda candidate: regexp_extract_all(candidate, lit(pattern), 0),
            )
        ),
        lambda match: struct(
            F.length(match).cast("long").alias("length"),
            predicate(match).alias("accepted"),
        ),
    )
    return _let(evaluated_matches, locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings of ``text`` before, between and after ``spans``, merging adjacent or overlapping spans."""

    def extract_gaps(gaps: Column) -> Column:
        start = gaps[0].start
        end = element_at(gaps, -1).end
        return _let(
            substr(text, start + 1, end - start),
            lambda part: transform(
                gaps,
                lambda gap: substr(part, gap.start - start + 1, gap.end - gap.start),
            ),
        )

    # Between the n-th end and the (n + 1)-th start, every span that has started has also ended.
    starts = array_prepend(sort_array(spans.end), 0)
    ends = array_append(spans.start, F.length(text))
    gaps = zip_with(starts, ends, lambda start, end: _struct(start=start, end=end))
    gaps = F.filter(
        gaps,
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == size(spans)),
    )
    return _let(
        gaps,
        lambda all_gaps: _flat_map_chunks(
            all_gaps, lambda chunk, _: extract_gaps(chunk)
        ),
    )


def _cumulative_sums(values: Column) -> Column:
    def accumulate_chunk(chunk: Column, offset: Column) -> Column:
        prefix_sum = aggregate(
            F.slice(values, 1, offset),
            lit(0).cast("long"),
            lambda acc, value: acc + value,
        )
        sums = aggregate(
            chunk,
            array(prefix_sum),
            lambda acc, value: array_append(acc, element_at(acc, -1) + value),
        )
        return F.slice(sums, 2, size(chunk))

    return _flat_map_chunks(values, accumulate_chunk)


def _flat_map_chunks(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Split a non-empty array into about sqrt(n) chunks and concatenate the results of ``func(chunk, offset)``.

    Appending to an array and seeking in a string both take linear time. Chunking avoids quadratic time on a text
    with a large number of matches.
    """
    length = ceil(sqrt(size(values))).cast("int")
    starts = sequence(lit(0), size(values) - 1, length)
    return flatten(
        transform(
            starts,
            lambda start: _let(
                F.slice(values, start + 1, length), lambda chunk: func(chunk, start)
            ),
        )
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    return _let(
        ordered,
        lambda items: F.filter(
            items, lambda item, index: ~item.eqNullSafe(get(items, index - 1))
        ),
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
