"""Tests that rule-based secret detection matches reference regexes. Inferred formats may add further findings.

All credentials here are synthetic test data generated from random characters.
"""

import hashlib
import itertools
import math
import random
import re
import string

import pytest

from tablewright.llm import plans
from tablewright.llm.automata import Automaton
from tablewright.sources.dataset import table_path
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
    select,
)
from tests.support import rows_of

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
SECRET_GENERATORS = {
    "prefixed": lambda rng: "mk_test_"
    + random_string(rng, string.ascii_letters + string.digits, 24),
    "grouped": lambda rng: "-".join(
        random_string(rng, "0123456789abcdef", length) for length in (8, 4, 4, 12)
    ),
    "shouted": lambda rng: random_string(rng, "0123456789ABCDEF", 32),
}


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def generate_long_word(seed):
    return generate_text(seed, 9).replace(" ", "").replace("é", "e")[: 16 + seed % 9]


def find_rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def test_automaton_infers_loop_and_probabilities_from_repeating_pattern():
    rng = random.Random(0)
    automaton = Automaton.infer(
        "+" + "-/" * int(-math.log2(rng.random())) for _ in range(4000)
    )
    assert len(automaton.moves) == 3
    assert automaton.log_likelihood("+" + "-/" * 30) == pytest.approx(
        31 * math.log(0.5), rel=0.05
    )
    assert automaton.log_likelihood("+-") == automaton.log_likelihood("-/") == -math.inf
    candidates = (
        "".join(chars)
        for length in range(10)
        for chars in itertools.product("+-/", repeat=length)
    )
    assert sum(
        math.exp(automaton.log_likelihood(candidate)) for candidate in candidates
    ) == pytest.approx(1 - 0.5**5, abs=0.01)


def test_rule_based_findings_match_reference_regex_spans(spark, sample_data, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_KEY",
        "apikey",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
        "passwd",
    ]
    fragments += [" ", "=", ":", '"', "'", "\N{GRINNING FACE}", "\n"]
    fragments += [
        "abc",
        "AKIA",
        "AKIA0123456789ABCDE",
        "F",
        "0123456789a",
        "0123456789ab",
        "token=",
        "x.y/z+",
    ]
    texts = [text for _, text, _ in generate_edge_case_documents()] + [
        random_string(rng, fragments, 40) for _ in range(400)
    ]
    texts += [
        text for (text,) in select(sample_data.path, "SELECT text FROM documents")
    ] + ["f" * 300_000]
    create_documents_df(
        spark, [(*row, None) for row in enumerate(texts)]
    ).write.parquet(table_path(str(tmp_path), "documents"))
    findings = sorted(rows_of(plans.secret_findings(spark, str(tmp_path))))
    for text, (_, *counts, digest, reported_spans) in zip(texts, findings, strict=True):
        expected_spans = find_rule_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in reported_spans.split(",")
            if span.startswith(tuple(PATTERNS))
        ] == expected_spans
