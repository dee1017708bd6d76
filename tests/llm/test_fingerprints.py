"""Tests for bottom-k sketch estimates, checked against exact set operations."""

import statistics

import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    from_hex,
    merge,
    merge_sketches_by,
    estimate_jaccard,
    minhash_sketch,
    to_hex,
)
from tablewright.runtime.session import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, rows_of


def shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def compute_exact_metrics(a, b):
    a, b = shingles(a), shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def estimate_metrics(spark, pairs):
    sketches_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        minhash_sketch(col("a")), minhash_sketch(col("b"))
    )
    a, b = col("a"), col("b")
    return rows_of(
        sketches_df.toDF("a", "b").select(
            estimate_jaccard(a, b),
            estimate_containment(a, b),
            estimate_distinct_shingles(a),
        )
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(0, 30)
    texts = [
        None,
        " ",
        "one",
        "ONE\n",
        "a b " * 500,
        text,
        replace_random_words(text, 1, 2),
        text[:90],
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_metrics(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_unbiased_for_long_texts(spark):
    texts = [generate_text(seed, 1000) for seed in range(2, 122)]
    pairs = [
        (text, f"{replace_random_words(text, 0, 60)} {generate_text(-1, 500)}")
        for text in texts
    ]
    errors = [
        (estimated[0] - exact[0], estimated[1] - exact[1], estimated[2] / exact[2] - 1)
        for estimated, exact in zip(
            estimate_metrics(spark, pairs),
            (compute_exact_metrics(*pair) for pair in pairs),
            strict=True,
        )
    ]
    for metric_errors, max_stdev in zip(
        zip(*errors, strict=True), (0.075, 0.085, 0.15), strict=True
    ):
        assert (
            abs(statistics.mean(metric_errors)) < max_stdev / 4
            and statistics.stdev(metric_errors) < max_stdev
        )


def test_containment_in_much_larger_text_is_null(spark):
    assert estimate_metrics(
        spark, [("just five words of text", generate_text(0, 60_000))]
    ) == [(0, None, 1)]


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = generate_text(0, 3000).split()
    chunks = [
        ("whole", " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    chunks_df = create_local_dataframe(
        spark,
        [*chunks, *chunks[:5], (None, ""), (None, None)],
        "hash string, text string",
    )
    merged = dict(
        rows_of(
            merge_sketches_by(
                chunks_df.withColumn("sketch", minhash_sketch(col("text"))), "hash"
            )
        )
    )
    full_sketch, head_sketch, tail_sketch = (
        minhash_sketch(lit(" ".join(chunk)))
        for chunk in (words, words[:904], words[900:])
    )
    sketches_df = (
        spark.range(1)
        .select(full_sketch, head_sketch, tail_sketch)
        .toDF("whole", "head", "tail")
    )
    assert_rows(
        sketches_df.select("whole", merge(col("head"), col("tail"))),
        [(merged["whole"], merged["whole"])],
    )
    assert len(merged["whole"]) == 64 and merged[None] == ()


@pytest.mark.parametrize(
    "rows", [generate_edge_case_documents(), []], ids=["odd", "none"]
)
def test_fingerprints_round_trip_through_hex(spark, rows):
    sketches_df = create_documents_df(spark, rows).select(
        minhash_sketch(col("text")).alias("own")
    )
    sketch = col("own")
    assert_rows(
        sketches_df.select(
            from_hex(to_hex(sketch)) == sketch, estimate_jaccard(sketch, sketch)
        ),
        [(True, 1.0)] * len(rows),
    )
