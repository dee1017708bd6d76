"""Tests for identity matching of returning students. All personal data is synthetic."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, collect_set

from tablewright.operators.typos import within_one_edit, with_typo_patterns
from tablewright.plans import student_feed, student_feed_sql
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.dataset import SCHEMAS, read_table
from tablewright.students.identity import match_newcomers, merge_matched
from tests import brute_force
from tests.support import (
    assert_rows,
    get_disk_bytes_written,
    rows_of,
    sum_task_metrics,
    write_dataset,
)


def generate_typos(word):
    for index in range(len(word) + 1):
        prefix, suffix = word[:index], word[index:]
        yield from (
            prefix + letter + rest
            for letter in ("", "a", "b", "é")
            for rest in (suffix, suffix[1:])
        )
        yield prefix + suffix[:2][::-1] + suffix[2:]


def test_words_share_typo_pattern_iff_within_one_edit(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("abé", repeat=length)
    ]
    patterns_df = with_typo_patterns(
        create_local_dataframe(spark, zip(words), "word string"), "word"
    )
    patterns = dict(rows_of(patterns_df.groupBy("word").agg(collect_set("pattern"))))
    for word in words:
        similar_words = {
            other for other in words if set(patterns[word]) & set(patterns[other])
        }
        assert similar_words == set(generate_typos(word)) & set(words)
    pairs_df = create_local_dataframe(
        spark, itertools.product(words, words), "a string, b string"
    )
    expected = [
        (word, other)
        for word in words
        for other in set(generate_typos(word)) & set(words)
    ]
    assert_rows(pairs_df.where(within_one_edit(col("a"), col("b"))), expected)


def test_name_matching_tolerates_one_edit_at_any_position_but_not_two(spark):
    name = "klmnopqrstu"
    one_edit_variants = set(generate_typos(name))
    two_edit_variants = {
        typo for variant in one_edit_variants for typo in generate_typos(variant)
    }
    students_df = create_local_dataframe(
        spark, [("known", name, "Art")], SCHEMAS["students"]
    )
    delta_df = create_local_dataframe(
        spark,
        [(None, variant, "Art") for variant in two_edit_variants],
        SCHEMAS["students"],
    )
    assert_rows(
        match_newcomers(students_df, delta_df)
        .where("candidate_st_id = 'known'")
        .select("name"),
        zip(one_edit_variants),
    )


def test_matching_rules_and_edge_cases(spark, at_any_size):
    long_name = "".join(random.Random(0).choices("abcdefgh", k=1000))
    students = [
        ("st100", "Núñez, Ana", "Art"),
        ("st100", "Núñez, Ana", "Art"),
        ("st245", "O'Hara, Bo", "Law"),
        ("st300", None, "Law"),
        ("st470", f"{long_name}, Ed", "Law"),
        ("st580", "Lee, Jon", "Art"),
        ("st690", "Okonkwo, Flo", "Law"),
        (None, "Nobody, Cy", "Art"),
        *((f"twin{i}", "Lee, Di", "Art") for i in range(300)),
    ]
    cases = [
        (" ST300", None, None, "matched", "st300", "same_clean_id"),
        ("x0", "NUNEZ ANA", "Art", "matched", "st100", "same_name_same_department"),
        ("x1", "ANA NUNEZ", "Art", "matched", "st100", "same_name_same_department"),
        (None, "Ohara, Bo", "Law", "matched", "st245", "same_name_same_department"),
        ("st254", "O'Hara, Bo", "Art", "matched", "st245", "same_name_similar_id"),
        ("st58", "Lee, Jon", "Art", "matched", "st580", "same_name_same_department"),
        (
            "y0",
            f"{long_name[:500]}{long_name[501:]}, Ed",
            "Law",
            "matched",
            "st470",
            "similar_name_same_department",
        ),
        ("y1", "Lee, Jon", "Art", "review", "st580", "same_name_same_department"),
        ("x2", "Nunes, Ana", "Art", "review", "st100", "similar_name_same_department"),
        ("y2", "Okonkwo, Flo", "Law", "conflict", "st690", "same_name_same_department"),
        ("y2", "Someone, Else", "Law", "new", None, None),
        ("x3", "Lee, Di", "Art", "ambiguous", None, "same_name_same_department"),
        ("x4", "Nunes, Ana", "Law", "new", None, None),
        ("x5", "Nunes, Ann", "Art", "new", None, None),
        ("x6", None, "Law", "new", None, None),
        ("x7", "Nobody, Cy", "Art", "new", None, None),
    ]
    delta = [case[:3] for case in cases] * 2 + [("st100", "Renamed, Ana", "Art")]
    input_dfs = (
        create_local_dataframe(spark, rows, SCHEMAS["students"])
        for rows in (students, delta)
    )
    expected = [
        (
            *row,
            status,
            candidate_id if status == "matched" else None,
            candidate_id,
            rule,
        )
        for *row, status, candidate_id, rule in cases
    ]
    assert_rows(match_newcomers(*input_dfs), expected)


def test_new_student_with_similar_name_does_not_overwrite_existing_student(spark):
    existing_student = ("st100", "Lee, Jon", "Art")
    new_student = ("st987", "Lee, Jan", "Art")
    merged_df = merge_matched(
        *(
            create_local_dataframe(spark, [row], SCHEMAS["students"])
            for row in (existing_student, new_student)
        )
    )
    assert_rows(merged_df, [(*existing_student, None), (*new_student, "st987")])


def test_false_match_rate_is_low_for_shared_names(spark):
    rng = random.Random(4)

    def generate_names(pool_size):
        pool = [
            "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
            for _ in range(pool_size)
        ]
        return rng.choices(pool, [1 / rank for rank in range(1, pool_size + 1)], k=9000)

    full_names = map(", ".join, zip(generate_names(9000), generate_names(900)))
    people = [
        (f"{rng.getrandbits(48):x}", name, rng.choice("ABCDEFGH"))
        for name in full_names
    ]
    new_students = people[:3000]
    existing_students = people[3000:]
    delta = new_students + [
        (f"again {st_id}", *rest) for st_id, *rest in existing_students[:3000]
    ]
    matches_df = match_newcomers(
        *(
            create_local_dataframe(spark, rows, SCHEMAS["students"])
            for rows in (existing_students, delta)
        )
    )
    outcomes = Counter(
        rows_of(matches_df.selectExpr("status", "st_id = 'again ' || candidate_st_id"))
    )
    assert outcomes["review", False] > 100
    assert (
        outcomes["matched", True] > 700
        and outcomes["matched", False] <= 0.01 * outcomes["matched", True]
    )


def test_fuzzy_name_matching_has_high_recall_and_few_false_positives(
    spark, sample_data
):
    rng = random.Random(2)
    people = sample_data.select(
        "SELECT st_id, min(name), min(department_name) FROM students WHERE st_id <> '' GROUP BY 1 "
        "HAVING count(*) = 1 AND length(min(name)) BETWEEN 8 AND 60 AND min(department_name) IS NOT NULL ORDER BY 1"
    )
    new_students = people[:100]
    returning = people[100:]

    def add_typo(name):
        index = rng.choice(
            [index for index, letter in enumerate(name) if letter.isalpha()]
        )
        return name[:index] + rng.choice(["", "q", name[index] * 2]) + name[index + 1 :]

    delta = [
        (f"new {st_id}", add_typo(name), department)
        for st_id, name, department in people
    ]
    is_new_student = col("st_id").isin([st_id for st_id, *_ in new_students])
    students_df = read_table(spark, sample_data.path, "students").where(~is_new_student)
    matches_df = match_newcomers(
        students_df, create_local_dataframe(spark, delta, SCHEMAS["students"])
    )
    candidate_by_id = dict(rows_of(matches_df.select("st_id", "candidate_st_id")))
    assert sum(
        candidate_by_id[f"new {st_id}"] == st_id for st_id, *_ in returning
    ) >= 0.98 * len(returning)
    assert (
        sum(candidate_by_id[f"new {st_id}"] is not None for st_id, *_ in new_students)
        <= 2
    )


def test_matched_upsert_uses_matched_ids_as_merge_keys(spark, sample_data):
    students = sample_data.rows("students")
    delta = [
        row[2:]
        for row in sample_data.select(student_feed_sql.STUDENT_DEPARTMENT_LOOKUP)
    ]
    matches = rows_of(student_feed.student_identity_matching(spark, sample_data.path))
    existing_ids = {row[0] for row in students} - {None}
    assert Counter(match[:3] for match in matches) == Counter(
        {row for row in delta if row[0] not in existing_ids}
    )
    matched_id_by_row = {
        match[:3]: match[4] for match in matches if match[3] == "matched"
    }
    rekeyed_delta = [
        (matched_id_by_row.get(row, row[0]), *row[1:], row[0]) for row in delta
    ]
    expected = brute_force.upsert([(*row, None) for row in students], rekeyed_delta)
    assert_rows(student_feed.student_matched_upsert(spark, sample_data.path), expected)


def test_finds_typo_candidates_among_many_names_with_same_suffix(spark, at_any_size):
    rng = random.Random(5)
    prefixes = rng.sample(
        ["".join(letters) for letters in itertools.product("abcdefgh", repeat=5)], 1200
    )
    existing_prefixes = prefixes[:1000]
    incoming_prefixes = prefixes[1000:]
    students = [
        (f"st {prefix}", f"{prefix}zzz, Kim", "Art") for prefix in existing_prefixes
    ] * 2
    delta = [(None, f"{prefix}zzz, Kim", "Art") for prefix in incoming_prefixes]

    def get_expected_match(prefix):
        substitutions = (
            prefix[:index] + letter + prefix[index + 1 :]
            for index in range(5)
            for letter in "abcdefgh"
        )
        candidates = {*generate_typos(prefix), *substitutions} & set(existing_prefixes)
        return bool(candidates), (
            f"st {min(candidates)}" if len(candidates) == 1 else None
        )

    rare_name_pair = ("st apart", "Okonkwo, Flo", "Law"), (None, "Okonkow, Flo", "Law")
    input_dfs = (
        create_local_dataframe(spark, [*rows, row], SCHEMAS["students"])
        for rows, row in zip((students, delta), rare_name_pair)
    )
    matches_df = match_newcomers(*input_dfs).select(
        "name", col("status") != "new", "candidate_st_id"
    )
    expected = [
        (f"{prefix}zzz, Kim", *get_expected_match(prefix))
        for prefix in incoming_prefixes
    ]
    assert_rows(matches_df, [*expected, ("Okonkow, Flo", True, "st apart")])


@pytest.mark.parametrize(
    "plan",
    [
        student_feed.student_matched_upsert,
        student_feed.student_identity_matching,
        student_feed.student_returns_matching,
    ],
)
def test_matching_disk_usage_per_student_is_bounded(spark, tmp_path, as_if_large, plan):
    rng = random.Random(6)

    def generate_student():
        family_name, given_name = (
            "".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(2)
        )
        return f"st{rng.randrange(10**10)}", f"{family_name}, {given_name}"

    students = [(*generate_student(), "Art") for _ in range(5000)]
    returning_rows = [
        (i, 1, None, generate_student()[0], 1, name[1:])
        for i, (_, name, _) in enumerate(students[:500])
    ]
    tables = {
        "students": students,
        "student_returns": returning_rows,
        "student_changes": [(*row, None, None, None) for row in returning_rows],
        "department_lines": [(1, "1,Art")],
    }
    dataset = write_dataset(tmp_path, tables)
    bytes_before = get_disk_bytes_written(spark)
    assert plan(spark, dataset.path).count() >= len(returning_rows)
    assert 0 < (get_disk_bytes_written(spark) - bytes_before) / len(students) < 1000


@pytest.mark.parametrize("namesakes", [3, 1000])
def test_id_matching_tolerates_one_edit_for_rare_and_common_names(
    spark, at_any_size, namesakes
):
    st_id = "klmnöpqrstuv"
    one_edit_ids = sorted(set(generate_typos(st_id)) - {st_id})[::2]
    two_edit_ids = ["lkmnöpqrstvu", "lmnöpqrstu", "klmnxyqrstuv", "aklmnöpqrstuva"]
    students = [
        (existing_id, "Lee, Di", "Art")
        for existing_id in (st_id, *map(str, range(namesakes)))
    ]
    delta = [
        (incoming_id, "Lee, Di", "Law") for incoming_id in one_edit_ids + two_edit_ids
    ] + [("klmnöpqrstux", "Lee, Jon", "Law")]
    matches_df = match_newcomers(
        *(
            create_local_dataframe(spark, rows, SCHEMAS["students"])
            for rows in (students, delta)
        )
    )
    expected = [
        (incoming_id, st_id, "same_name_similar_id") for incoming_id in one_edit_ids
    ]
    assert_rows(
        matches_df.where("status != 'new'").select("st_id", "matched_st_id", "rule"),
        expected,
    )


def rows_shuffled_per_student(spark, returning):
    """Match 200 incoming rows against 20,000 students and return the shuffle records written per student.

    The first ``returning`` rows are existing students with new IDs. Names are drawn from a small pool.
    """
    rng = random.Random(7)
    name_pool = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(200)]
    names = rng.sample(
        [
            ", ".join(parts)
            for parts in itertools.combinations_with_replacement(name_pool, 2)
        ],
        20_000,
    )
    students = [(f"st{rng.randrange(10**9, 10**10)}", name, "Art") for name in names]
    delta = [
        (f"new {i}", names[i], "Art" if i < returning else "Law") for i in range(200)
    ]
    records_before = sum_task_metrics(spark, "shuffleRecordsWritten")
    matches_df = match_newcomers(
        *(
            create_local_dataframe(spark, rows, SCHEMAS["students"])
            for rows in (students, delta)
        )
    )
    expected = [
        (f"new {i}", students[i][0] if i < returning else None) for i in range(200)
    ]
    assert_rows(matches_df.select("st_id", "candidate_st_id"), expected)
    return (sum_task_metrics(spark, "shuffleRecordsWritten") - records_before) / len(
        students
    )


def test_unneeded_signatures_and_id_fragments_are_not_shuffled(spark, as_if_large):
    assert 0 < rows_shuffled_per_student(spark, returning=0) < 13


def test_candidate_lookup_and_scoring_do_not_shuffle_all_names(spark, as_if_large):
    assert 0 < rows_shuffled_per_student(spark, returning=200) < 10


@pytest.mark.parametrize(("relatives", "status"), [(1, "matched"), (30, "review")])
def test_name_frequency_counts_distinct_students(spark, relatives, status):
    students = [
        ("st100", "Okonkwo, Florence", "Law"),
        *((f"other{i}", "Lee, Di", "Art") for i in range(100)),
    ]
    for name in ("Okonkwo, Ada", "Abara, Florence"):
        students += [(f"{name} {i % relatives}", name, "Art") for i in range(30)]
    delta = [("again", "Okonkwo, Florence", "Law")]
    matches_df = match_newcomers(
        *(
            create_local_dataframe(spark, rows, SCHEMAS["students"])
            for rows in (students, delta)
        )
    )
    assert_rows(matches_df.select("status", "candidate_st_id"), [(status, "st100")])
