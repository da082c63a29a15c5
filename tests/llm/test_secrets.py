import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, combinations, pairwise
from math import log2
from pathlib import Path
from pydoc_data.topics import topics
from random import Random
from string import ascii_letters, ascii_lowercase, digits, hexdigits
from zipfile import ZipFile

import pyspark
import pytest
from pyspark.sql.functions import col

from shelfwork.llm.gibberish import COMMON_BIGRAMS, CUT_EVIDENCE, KEY_EVIDENCE
from shelfwork.llm.queries import read_table, secret_findings
from shelfwork.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    CharacterClass,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

# All credentials in this file are synthetic test data.
RANDOM_KEY = "q7Zp2LmX9vRt4KbW8sYd3HnC"

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        count / len(window) * log2(count / len(window))
        for count in Counter(window).values()
    )


def looks_like_key(token):
    def score_bigram(left, right):
        if {left, right} & set("+/_-") or (left + right).isdigit():
            return -1
        if left.isdigit() or right.isdigit():
            return 3
        return (
            -2
            if (left + right).lower() in COMMON_BIGRAMS
            and not (left.islower() and right.isupper())
            else 2
        )

    prefix_sums = [0, *accumulate(score_bigram(*pair) for pair in pairwise(token))]
    return any(
        prefix_sums[end] - prefix_sums[start]
        >= KEY_EVIDENCE + CUT_EVIDENCE * ((start > 0) + (end < len(token) - 1))
        for start, end in combinations(range(len(token)), 2)
    )


def reference_secret_spans(text):
    entropy_spans = {
        ("entropy", *match.span())
        for alphabet, window, min_bits in CHARACTER_CLASSES
        for match in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text or "")
        if not any(re.search(pattern, match[0]) for pattern in ALLOW_LIST)
        and looks_like_key(match[0])
        if max(
            entropy(match[0][start : start + window])
            for start in range(len(match[0]) - window + 1)
        )
        >= min_bits
    }
    return sorted(
        [*find_pattern_spans(text), *sorted(entropy_spans)], key=lambda span: span[1]
    )


def generate_non_secrets(n_per_kind):
    """Return non-secret strings by kind: English words plus a number in four naming styles, and Spark class paths."""
    rng = Random(0)
    words = sorted(set(re.findall(r"\b[a-z]{3,12}\b", " ".join(topics.values()))))
    phrases = [
        rng.sample([*rng.sample(words, 4), str(rng.randint(1, 2030))], 5)
        for _ in range(n_per_kind)
    ]
    jars = sorted(Path(pyspark.__file__).with_name("jars").glob("spark-*.jar"))
    paths = sorted(
        {name.partition("$")[0] for jar in jars for name in ZipFile(jar).namelist()}
    )
    return {
        "tags": ["#" + "".join(phrase) for phrase in phrases],
        "names": ["".join(map(str.title, phrase)) for phrase in phrases],
        "constants": ["_".join(phrase).upper() for phrase in phrases],
        "slugs": [
            "https://wiki.test/wiki/" + "_".join(phrase).title() for phrase in phrases
        ],
        "paths": rng.choices(
            [path for path in paths if re.search(r"\d", path)], k=n_per_kind
        ),
    }


def collect_secret_spans(spark, docs, **options):
    return [
        (doc_id, [tuple(span.values()) for span in spans])
        for doc_id, spans in collect_sorted_rows(
            scan_secrets(documents(spark, docs), **options)
        )
    ]


def test_pattern_spans_match_reference_on_edge_cases(spark):
    rng = Random(0)
    fragments = [
        "ToKen",
        "api_key",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "MADEUP1234",
        "feedface00",
        "z" * 6,
    ]
    docs = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)]
    docs += [
        (300, "token: password = madeupmadeup"),
        (301, "é 0000000000000000" * 20_000),
        *EDGE_CASE_DOCS,
    ]
    pattern_spans = [
        (doc_id, [span for span in spans if span[0] != "entropy"])
        for doc_id, spans in collect_secret_spans(spark, docs)
    ]
    assert_same_rows(
        pattern_spans, [(doc_id, find_pattern_spans(text)) for doc_id, text in docs]
    )


def test_detects_minimum_length_secret_for_each_pattern(spark):
    shortest_secrets = ["apikey'  =  'a.b=c.d=e.f=", "AKIA" + "M" * 14, "f" * 16]
    docs = list(
        enumerate(
            f"é {secret[:end]} é" for secret in shortest_secrets for end in (None, -1)
        )
    )
    assert [len(find_pattern_spans(text)) for _, text in docs] == [1, 0] * 3
    assert collect_secret_spans(spark, docs, classes=[]) == [
        (doc_id, find_pattern_spans(text)) for doc_id, text in docs
    ]


def test_custom_character_class_with_short_window_expands_candidates(spark):
    docs = [(1, "say a!1?é2, then"), (2, "say aaa111, then")]
    actual = collect_secret_spans(
        spark, docs, classes=[CharacterClass("aé12!?", window=6, min_bits=2.5)]
    )
    assert actual == [(1, [("entropy", 4, 10)]), (2, [])]


def test_incremental_entropy_matches_brute_force(spark):
    rng = Random(0)
    tokens = [
        "".join(rng.choices(hexdigits[: 1 + i % 22], k=8 + i % 30)) for i in range(200)
    ]
    peaks_df = make_df(spark, "run string", zip(tokens)).select(
        "run", peak_entropy(col("run"), hexdigits, 8).alias("peak")
    )
    for token, peak in collect_sorted_rows(peaks_df):
        assert peak == pytest.approx(
            max(entropy(token[start : start + 8]) for start in range(len(token) - 7)),
            abs=1e-9,
        )


def test_detects_random_tokens_despite_padding_and_skips_allow_listed_tokens(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "3F2504E0-4F89-41D3-9A0C-7B6DE82C5A1B",
        "posts/2024/why-quick-foxes-jump",
    ]
    texts = [
        f"é {RANDOM_KEY}.",
        "A" * 300 + RANDOM_KEY + "A" * 300,
        " ".join(non_secrets),
        f"{RANDOM_KEY}EXAMPLE",
        "Ab1" * 30,
    ]
    assert collect_secret_spans(spark, enumerate(texts)) == [
        (0, [("entropy", 2, 26)]),
        (1, [("entropy", 0, 624)]),
        (2, []),
        (3, []),
        (4, []),
    ]


@pytest.mark.parametrize(
    "alphabet", [ascii_lowercase + digits, ascii_lowercase + "234567"]
)
def test_redacts_single_case_keys(spark, alphabet):
    # These keys are synthetic test data.
    rng = Random(0)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in (20, 24, 32)
        for _ in range(200)
    ]
    keys += [key.upper() for key in keys]
    non_secret = "donaudampfschifffahrtsgesellschaft UNCHARACTERISTICALLY " + "xy12" * 8
    redacted_df = redact_secrets(documents(spark, enumerate([*keys, non_secret])), "#")
    text_counts = Counter(text for (text,) in collect_sorted_rows(redacted_df, "text"))
    assert text_counts["#"] >= 0.98 * len(keys) and text_counts[non_secret] == 1


def test_flags_keys_but_not_words_paths_or_slugs(spark):
    # These keys are synthetic test data.
    rng = Random(0)
    texts_by_kind = generate_non_secrets(1_000)
    texts_by_kind["chosen"] = [
        "annualfinancialreport2023",
        "#blackfridayshopping2024",
        "https://wiki.test/wiki/2016_Summer_Olympics_medal_table",
        "org/apache/spark/sql/execution/datasources/v2/FileScan",
    ]
    texts_by_kind["keys"] = [
        "".join(rng.choices(ascii_letters + digits, k=20 + i % 21))
        for i in range(1_000)
    ]
    texts_by_kind["keys in paths"] = [
        f"https://hooks.test/services/Incoming_Messages/{key}"
        for key in texts_by_kind["keys"]
    ]
    kinds = [kind for kind, texts in texts_by_kind.items() for _ in texts]
    findings = collect_secret_spans(
        spark, enumerate(text for texts in texts_by_kind.values() for text in texts)
    )
    flagged = Counter(kinds[doc_id] for doc_id, spans in findings if spans)
    assert flagged.pop("keys") >= 980 and flagged.pop("keys in paths") >= 980
    assert flagged["chosen"] == 0 and all(
        count < 10 for count in flagged.values()
    ), flagged


def test_all_spans_match_reference(spark):
    rng = Random(1)
    fragments = [
        text for texts in generate_non_secrets(20).values() for text in texts
    ] + [" ", "é", "/", "token="] * 20
    fragments += [
        "".join(rng.choices(char_class.alphabet, k=length))
        for char_class in CHARACTER_CLASSES
        for length in range(4, 34)
    ]
    docs = [
        *((doc_id, "".join(rng.choices(fragments, k=8))) for doc_id in range(500)),
        *EDGE_CASE_DOCS,
    ]
    expected = [(doc_id, reference_secret_spans(text)) for doc_id, text in docs]
    assert_same_rows(collect_secret_spans(spark, docs), expected)
    assert sum(kind == "entropy" for _, spans in expected for kind, _, _ in spans) > 500


def test_allow_list_does_not_suppress_pattern_matches(spark):
    docs = [(1, f"token={RANDOM_KEY}")]
    assert collect_secret_spans(spark, docs, allow_list=[]) == [
        (1, [("assign", 0, 30), ("entropy", 6, 30)])
    ]
    assert collect_secret_spans(spark, docs, allow_list=["^q7"]) == [
        (1, [("assign", 0, 30)])
    ]


def test_redacts_overlapping_secrets_with_single_marker(spark):
    expected = {
        f'😀 token = "{"0f" * 20}" and {RANDOM_KEY}': '😀 #" and #',
        f"{'0' * 16}AKIA{'Z' * 14} é" * 5_000: "# é" * 5_000,
        RANDOM_KEY: "#",
        "clean": "clean",
        "": "",
        None: None,
    }
    docs_df = documents(spark, enumerate(expected))
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns and collect_sorted_rows(
        redacted_df, "doc_id", "text"
    ) == list(enumerate(expected.values()))


def test_empty_input(spark):
    assert collect_secret_spans(spark, []) == []


def test_sample_scan_matches_reference_without_python_udfs_or_shuffle(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    findings_df = secret_findings(spark, sample_dir)
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_physical_plan(findings_df)
    ]
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        spans = find_pattern_spans(text)
        counts, pattern_spans_csv = Counter(kind for kind, _, _ in spans), ",".join(
            "%s:%d:%d" % span for span in spans
        )
        digest = sha256(pattern_spans_csv.encode()).hexdigest()
        all_spans_csv = ",".join("%s:%d:%d" % s for s in reference_secret_spans(text))
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in REFERENCE_PATTERNS),
                digest,
                all_spans_csv,
            )
        )
    assert collect_sorted_rows(findings_df) == expected
