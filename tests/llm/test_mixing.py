"""Tests that source mixes meet their target sizes and apportionment matches the Sainte-Lague method."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.llm import plans
from tablewright.llm.mixing import (
    MixConfig,
    apportion,
    mix_documents,
    plan_mix,
    word_count,
)
from tablewright.llm.plans_sql import SOURCE_TARGETS
from tablewright.runtime.session import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
    select,
)
from tests.support import assert_rows, get_final_plan, rows_of

SIZE_SCHEMA = "doc_id long, source string, size long"


def apportion_sequentially(quotas):
    allocations = [0] * len(quotas)
    for _ in range(int(sum(quotas) + 0.5)):
        allocations[
            max(
                range(len(quotas)),
                key=lambda index: quotas[index] / (2 * allocations[index] + 1),
            )
        ] += 1
    return allocations


def compute_target_sizes(sizes, weights):
    """Allocate the total size by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and size_per_weight * weights[name] > 3 * size
        }
        if not newly_capped:
            return {
                name: capped.get(name, size_per_weight * weights[name])
                for name in sizes
            }
        capped |= newly_capped


def test_apportion_matches_sequential_reference(spark):
    rng = random.Random(0)
    group_sizes = [*range(1, 31)] * 3
    quota_groups = [
        [rng.choice([0, 0.4, 0.6, 1.5, rng.expovariate(0.02)]) for _ in range(size)]
        for size in group_sizes
    ]
    rows = [
        (group_id, member_id, float(quota))
        for group_id, quotas in enumerate(quota_groups)
        for member_id, quota in enumerate(quotas)
    ]
    allocations_df = apportion(
        create_local_dataframe(spark, rows, "assembly int, party int, due double"),
        "assembly",
        "party",
        "due",
    )
    expected = [
        (group_id, *allocation)
        for group_id, quotas in enumerate(quota_groups)
        for allocation in enumerate(apportion_sequentially(quotas))
    ]
    assert_rows(allocations_df.drop("due"), expected)


def test_source_mix_matches_sql_targets_and_avoids_expensive_operators(
    spark, sample_data
):
    mix_df = plans.source_mix(spark, sample_data.path)
    assert_rows(
        mix_df.select("doc_id", "size", "source_size", "target"),
        select(sample_data.path, SOURCE_TARGETS),
    )
    assert not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_final_plan(mix_df),
    )


def test_skewed_and_capped_sources_meet_targets_regardless_of_partitioning(
    spark, request
):
    rng = random.Random(1)
    doc_counts = {
        "": 40,
        "Z": 3,
        "a": 1000,
        "b": 0,
        "é": 300,
        "Ｚ": 90,
        "\N{GRINNING FACE}": 500,
        None: 60,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randrange(900)) for doc_id, source in enumerate(sources)
    ] + [(-1, "b", None)]
    config = MixConfig(weights=(1, 2, 3), cell_documents=50)
    plan_rows = rows_of(plan_mix(create_documents_df(spark, rows, SIZE_SCHEMA), config))

    sizes = {
        source: sum(size or 0 for _, name, size in rows if name == source)
        for source in doc_counts
    }
    expected_targets = compute_target_sizes(
        sizes, {source: index % 3 + 1 for index, source in enumerate(doc_counts)}
    )
    words_by_source = Counter()
    for (
        _,
        size,
        source_size,
        target,
        sampled_words,
        copies,
        start,
        extra_words,
        source,
    ) in plan_rows:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(expected_targets[source]),
        )
        assert (
            sampled_words == copies * size + extra_words <= 3 * size
            and start + extra_words <= size
        )
        words_by_source[source] += sampled_words
    assert words_by_source == {
        source: pytest.approx(target, rel=0.005)
        for source, target in expected_targets.items()
    }

    request.getfixturevalue("as_if_large")
    assert_rows(
        plan_mix(
            create_documents_df(spark, rows[::-1], SIZE_SCHEMA).repartition(3), config
        ),
        plan_rows,
    )


def test_mixed_documents_match_planned_word_counts(spark):
    rows = [
        *generate_edge_case_documents(),
        *((doc_id, generate_text(doc_id, 200), "c") for doc_id in range(10, 40)),
    ]
    docs_df = create_documents_df(spark, rows)
    config = MixConfig(weights=(1, 2), share=0.2)
    mix_df = mix_documents(docs_df, config)
    assert mix_df.columns == docs_df.columns
    word_counts = Counter()
    original_texts = {doc_id: text for doc_id, text, _ in rows}
    for doc_id, text in rows_of(mix_df.select("doc_id", "text")):
        assert text.strip() and text in original_texts[doc_id]
        word_counts[doc_id] += len(text.encode().split())
    plan_df = plan_mix(docs_df.withColumn("size", word_count(col("text"))), config)
    assert_rows(
        plan_df.where("taken > 0").groupBy("doc_id").sum("taken"), word_counts.items()
    )
    assert word_counts[5] == 3 * 5 and 0 < word_counts[-(2**63)] < 60_000


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]], ids=["no rows", "no words"])
def test_empty_input_samples_no_words(spark, rows):
    assert_rows(
        plan_mix(create_documents_df(spark, rows, SIZE_SCHEMA), MixConfig()).select(
            "target", "taken"
        ),
        [(0.0, 0)] * len(rows),
    )


@pytest.mark.parametrize(
    ("hot_size", "other_size", "cell_documents"),
    [(100, 100, 10), (100, 100, 25), (1, 1000, 10)],
    ids=[
        "a quarter of a block a cell",
        "two thirds of a block a cell",
        "cells that cannot fill a block",
    ],
)
def test_sources_meet_targets_regardless_of_cell_size(
    spark, hot_size, other_size, cell_documents
):
    rows = [(doc_id, "hot", hot_size) for doc_id in range(10_000)]
    rows += [(-index, f"other {index % 20}", other_size) for index in range(1, 4001)]
    plan_df = plan_mix(
        create_local_dataframe(spark, rows, SIZE_SCHEMA),
        MixConfig(cell_documents=cell_documents),
    )
    totals = rows_of(
        plan_df.groupBy("source", "target").agg(
            F.sum("taken"), F.max(col("taken") / col("size"))
        )
    )
    assert len(totals) == 21
    for _, target, sampled_words, max_repeats in totals:
        assert sampled_words == pytest.approx(target, rel=0.005) and max_repeats <= 3
