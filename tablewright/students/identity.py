"""Entity resolution for students who reappear under a new or mistyped id.

Each match rule derives blocking keys that are equal when the rule holds, so only keys and row numbers are
shuffled. Small blocks are compared pairwise. For large blocks, the table is aggregated to one row per
signature before the join. A very common name therefore costs no more than a rare one, and is reported
as ambiguous.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    length,
    levenshtein,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    posexplode,
    product,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    trim,
    when,
    xxhash64,
)

from tablewright.functions.nulls import all_not_null
from tablewright.functions.text import normalize_text
from tablewright.operators.bloom import split_by_bloom_filter
from tablewright.operators.joins import semi_join, anti_join, skew_join
from tablewright.operators.merge import upsert
from tablewright.operators.stack import union_all
from tablewright.operators.typos import (
    within_one_edit,
    with_typo_patterns,
    with_typo_segments,
)
from tablewright.runtime.scratch import (
    leaving_only_result,
    materialize,
    materialize_if_needed,
)
from tablewright.runtime.sizes import is_small
from tablewright.students.records import KEY, STUDENT_COLUMNS
from tablewright.students.table_checks import normalize_id

# In priority order, from the strongest evidence to the weakest.
MATCH_RULES = [
    "same_clean_id",
    "same_name_same_department",
    "same_name_similar_id",
    "similar_name_same_department",
]

# A name is rare if the expected number of chance name collisions in its department is at most this value.
MAX_EXPECTED_NAME_COLLISIONS = 0.01

# In shorter family or given names, a typo too often produces another real name, such as Jan and Jon.
MIN_FUZZY_MATCH_LETTERS = 10

# Approximate row count at which a block is large. Sizes are estimated by sampling, which affects the plan, never the result.
_LARGE_BLOCK_THRESHOLD = 256
_SAMPLE_FRACTION = 1 / 32

# Maps each fuzzy rule to (column that must match exactly, column that may contain a typo).
_FUZZY_RULES = {
    "same_name_similar_id": ("whole", "id"),
    "similar_name_same_department": ("department_name", "whole"),
}

_MATCH_COLUMNS = ("id", "whole", "department_name")
_RANGE_COLUMNS = ("least", "greatest")


@leaving_only_result
def match_newcomers(students: DataFrame, delta: DataFrame) -> DataFrame:
    """Find the most likely existing student for each distinct delta row whose id is not in the table.

    The first rule in ``MATCH_RULES`` that finds a candidate is used. Name comparison ignores case,
    accents, whitespace, punctuation and the order of the name parts; similar means within one edit.
    If the rule finds exactly one student, that student is ``candidate_st_id``, and the ``status`` is

    - 'matched', with ``matched_st_id``, if the ids are also similar or the name is rare;
    - 'review' if the only evidence is a name that could belong to a different person;
    - 'conflict' if it would be matched, but other rows with the same source id resolve to a different id.

    The status is 'ambiguous' if the rule finds several students, and 'new' if no rule finds any.
    """
    existing_ids = students.select(KEY).distinct()
    unknown_id_rows = skew_join(
        delta.select(STUDENT_COLUMNS),
        existing_ids,
        on=KEY,
        how="left_anti",
        unique=True,
    ).distinct()
    incoming = materialize(
        _with_match_fields(unknown_id_rows).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    existing = _assign_student_numbers(students)

    exact_keys = materialize(_exact_match_keys(incoming, "row_no"))
    exact_matches = materialize(
        _select_best_matches(
            _match_by_signature(
                exact_keys,
                _exact_match_keys(_with_candidate_range(existing), *_RANGE_COLUMNS),
            )
        )
    )
    # Fuzzy matching multiplies rows, so run it only on rows without an exact match.
    unmatched = materialize(
        incoming.join(exact_matches, "row_no", "left_anti").select(
            "row_no", *_MATCH_COLUMNS
        )
    )
    best_matches = exact_matches.union(
        materialize(
            _select_best_matches(
                _find_fuzzy_matches(unmatched, _with_candidate_range(existing))
            )
        )
    )

    match_results = materialize(
        incoming.join(_resolve_candidates(best_matches, existing), "row_no", "left")
    )
    is_single = col("is_single").eqNullSafe(True)
    flagged = match_results.where(is_single).join(
        _flag_rare_names(match_results, existing, max(1, students.count())),
        "row_no",
        "left",
    )
    return _decide(union_all([flagged, match_results.where(~is_single)], by_name=True))


def merge_matched(students: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert a delta after remapping matched rows to their existing ids; ``sent_st_id`` keeps the source id.

    Rows with status 'review' or 'conflict' are inserted under their source id and overwrite no existing student.
    """
    row_key = struct(*STUDENT_COLUMNS).alias("row")
    matches = (
        match_newcomers(students, delta)
        .where(all_not_null("matched_st_id"))
        .select(row_key, "matched_st_id")
    )
    joined = skew_join(
        delta.select("*", row_key), matches, on="row", how="left", unique=True
    )
    remapped = joined.withColumns(
        {KEY: coalesce("matched_st_id", KEY), "sent_st_id": col(KEY)}
    )
    return upsert(
        students, materialize_if_needed(remapped.drop("row", "matched_st_id")), KEY
    )


def _with_match_fields(df: DataFrame) -> DataFrame:
    """Add the normalized ``id`` and ``family``, ``given`` and ``whole`` names. An empty ``id`` or ``whole`` becomes null."""
    return _with_id_and_full_name(_with_normalized_names(df))


def _with_normalized_names(df: DataFrame) -> DataFrame:
    family_name = substring_index("name", ",", 1)
    name_parts = struct(
        normalize_text(family_name).alias("family"),
        normalize_text(substr("name", length(family_name) + 2)).alias("given"),
    )
    # Use a generator so normalization runs once per row; a plain column would be re-evaluated by each filter.
    return df.select("*", inline(array(name_parts)))


def _with_id_and_full_name(df: DataFrame) -> DataFrame:
    columns = {"id": normalize_id(col(KEY)), "whole": concat("family", "given")}
    return df.withColumns(
        {name: nullif(column, lit("")) for name, column in columns.items()}
    )


def _assign_student_numbers(students: DataFrame) -> DataFrame:
    """Return rows with a non-blank id, adding match fields and a ``student_no`` that increases with id and name.

    A set of rows thus belongs to one student if and only if its lowest- and highest-numbered rows do.
    """
    normalized = _with_normalized_names(
        students.select(STUDENT_COLUMNS).where(trim(KEY) != "")
    ).drop("name")
    # The source partition id breaks ties between otherwise identical rows.
    ordered = normalized.withColumn("origin", spark_partition_id()).orderBy(
        KEY, "family", "given", "origin"
    )
    numbered = ordered.drop("origin").withColumn(
        "student_no", monotonically_increasing_id()
    )
    return _with_id_and_full_name(materialize(numbered))


def _with_candidate_range(existing: DataFrame) -> DataFrame:
    return existing.withColumns(dict.fromkeys(_RANGE_COLUMNS, col("student_no")))


def _range_aggregates() -> list[Column]:
    return [F.min("least").alias("least"), F.max("greatest").alias("greatest")]


def _exact_match_keys(people: DataFrame, *who: str) -> DataFrame:
    def build_match_key(rule: str, *parts: Column) -> Column:
        rule_no = MATCH_RULES.index(rule)
        return struct(
            lit(rule_no).alias("rule_no"),
            concat(lit(f"{rule_no}:"), *parts).alias("signature"),
        )

    department_suffix = concat(lit(":"), "department_name")
    match_keys = array(
        build_match_key("same_clean_id", col("id")),
        build_match_key("same_name_same_department", col("whole"), department_suffix),
        build_match_key(
            "same_name_same_department",
            nullif(concat("given", "family"), lit("")),
            department_suffix,
        ),
    )
    return people.select(*who, inline(match_keys)).where(all_not_null("signature"))


def _fuzzy_match_keys(
    people: DataFrame, *who: str, rule: str, length_errors: Sequence[int] = (0,)
) -> DataFrame:
    """Return one row per segment (``piece``) that may contain a typo, blocked on everything that must match exactly."""
    exact_column, fuzzy_column = _FUZZY_RULES[rule]
    match_fields = struct(
        md5(exact_column).alias("exact"), col(fuzzy_column).alias("typed")
    )
    eligible = people.select(*who, inline(array(match_fields))).where(
        all_not_null("exact", "typed")
    )
    return with_typo_segments(eligible, "typed", length_errors).select(
        *who, "piece", *_blocking_keys(rule, "exact", "rest")
    )


def _blocking_keys(rule: str, *exact_columns: str) -> list[Column]:
    """Return ``rule_no`` and two hashes of the exact-match columns: ``block`` and ``check``."""
    return [
        lit(MATCH_RULES.index(rule)).alias("rule_no"),
        xxhash64(*exact_columns).alias("block"),
        F.hash(*exact_columns).alias("check"),
    ]


def _sample(people: DataFrame) -> DataFrame:
    return people.sample(_SAMPLE_FRACTION, seed=0)


def _find_large_blocks(samples: Iterable[DataFrame], key: str) -> DataFrame:
    """Estimate from the samples which blocking keys have too many rows for pairwise comparison."""
    block_sizes = (
        union_all(df.select(key) for df in samples)
        .where(all_not_null(key))
        .groupBy(key)
        .count()
    )
    return materialize(
        block_sizes.where(
            col("count") >= _LARGE_BLOCK_THRESHOLD * _SAMPLE_FRACTION
        ).select(key)
    )


def _find_fuzzy_matches(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Like ``_match_by_signature``, but for the fuzzy rules. Ids are segmented only for very common names."""
    join_inputs = incoming, candidates.select(*_MATCH_COLUMNS, *_RANGE_COLUMNS)
    name_matches = _match_by_segments(*join_inputs, "similar_name_same_department")
    common_names = _find_large_blocks(map(_sample, join_inputs), "whole")
    if common_names.isEmpty():
        return name_matches.union(_match_similar_ids(*join_inputs))
    small_block_inputs = (anti_join(df, common_names, "whole") for df in join_inputs)
    large_block_inputs = (
        materialize(semi_join(df, common_names, "whole")) for df in join_inputs
    )
    return union_all(
        [
            name_matches,
            _match_similar_ids(*small_block_inputs),
            _match_by_segments(*large_block_inputs, "same_name_similar_id"),
        ]
    )


def _match_similar_ids(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find similar-id matches by comparing full ids pairwise among rows with the same name."""

    def build_match_keys(people: DataFrame, who: str) -> DataFrame:
        eligible = people.where(all_not_null("whole", "id"))
        return eligible.select(
            who,
            col("id").alias("piece"),
            *_blocking_keys("same_name_similar_id", "whole"),
        )

    return _match_pairwise(
        build_match_keys(incoming, "row_no"), build_match_keys(candidates, "least")
    )


def _match_by_segments(
    incoming: DataFrame, candidates: DataFrame, rule: str
) -> DataFrame:
    """Find matches for one fuzzy rule by comparing short segments of the column that may contain a typo.

    Segments are compared pairwise within each block. In large blocks they are expanded into typo
    signatures instead, which finds the same matches using many more rows but without generating all pairs.
    """
    build_incoming_keys = partial(
        _fuzzy_match_keys, rule=rule, length_errors=(-1, 0, 1)
    )
    build_candidate_keys = partial(_fuzzy_match_keys, rule=rule)
    large_blocks = _find_large_blocks(
        [
            build_incoming_keys(_sample(incoming)),
            build_candidate_keys(_sample(candidates)),
        ],
        "block",
    )
    incoming_keys = build_incoming_keys(incoming, "row_no")
    candidate_keys = build_candidate_keys(candidates, *_RANGE_COLUMNS).drop("rule_no")
    if large_blocks.isEmpty():
        return _match_pairwise(incoming_keys, candidate_keys)
    pairwise_matches = _match_pairwise(
        anti_join(incoming_keys, large_blocks, "block"),
        anti_join(candidate_keys, large_blocks, "block"),
    )
    incoming_keys = materialize(semi_join(incoming_keys, large_blocks, "block"))
    candidate_segments = (
        semi_join(candidate_keys, incoming_keys, "block")
        .groupBy("block", "check", "piece")
        .agg(*_range_aggregates())
    )
    return pairwise_matches.unionByName(
        _match_by_signature(
            materialize_if_needed(_expand_typo_signatures(incoming_keys)),
            _expand_typo_signatures(candidate_segments),
        )
    )


def _match_pairwise(incoming_keys: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    candidate_segments = candidate_keys.select(
        "block", "check", col("piece").alias("stored"), "least"
    )
    # Force a sort-merge join: Spark underestimates the size of exploded rows and might broadcast them.
    pairs = incoming_keys.join(candidate_segments.hint("merge"), ["block", "check"])
    # A single typo has a Levenshtein distance of at most 2, which is much cheaper to check first.
    is_similar = when(
        levenshtein("piece", "stored", 2) >= 0,
        within_one_edit(col("piece"), col("stored")),
    )
    return pairs.where(is_similar).select(
        "row_no", "rule_no", "least", col("least").alias("greatest")
    )


def _expand_typo_signatures(match_keys: DataFrame) -> DataFrame:
    signature_columns = "block", "check", "pattern"
    signature = struct(xxhash64(*signature_columns).alias("hash"), "check")
    return (
        with_typo_patterns(match_keys, "piece")
        .withColumn("signature", signature)
        .drop("piece", *signature_columns)
    )


def _match_by_signature(
    incoming_keys: DataFrame, candidate_keys: DataFrame
) -> DataFrame:
    """For each incoming signature, return the ``least`` and ``greatest`` student number among candidates that share it."""
    candidate_ranges = (
        _prefilter_candidates(candidate_keys, incoming_keys, "signature")
        .groupBy("signature")
        .agg(*_range_aggregates())
    )
    return skew_join(incoming_keys, candidate_ranges, on="signature", unique=True).drop(
        "signature"
    )


def _prefilter_candidates(
    candidates: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Prune candidates with a Bloom filter on the incoming keys. Skipped if ``incoming`` is small, as the join suffices."""
    return (
        candidates
        if is_small(incoming)
        else split_by_bloom_filter(candidates, incoming, key)[0]
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """For each incoming row, return the highest-priority matching rule and the range of student numbers it matched."""
    least = F.min(struct("rule_no", "least"))["least"]
    greatest = F.max(struct(-col("rule_no"), "greatest"))["greatest"]
    return matches.groupBy("row_no").agg(
        F.min("rule_no").alias("rule_no"),
        least.alias("least"),
        greatest.alias("greatest"),
    )


def _resolve_candidates(best_matches: DataFrame, existing: DataFrame) -> DataFrame:
    """For each incoming row, return its matching rule, a ``candidate``, and whether that candidate is unique."""
    range_bounds = best_matches.select(
        "row_no",
        "rule_no",
        explode(array_distinct(array(*_RANGE_COLUMNS))).alias("student_no"),
    )
    range_bounds = materialize_if_needed(range_bounds)
    student_lookup = _prefilter_candidates(
        existing.select("student_no", KEY, "family", "given"),
        range_bounds,
        "student_no",
    )
    joined = skew_join(range_bounds, student_lookup, on="student_no", unique=True)
    candidate = F.min(struct(KEY, "id", "family", "given")).alias("candidate")
    is_single = (F.min(KEY) == F.max(KEY)).alias("is_single")
    return (
        _with_id_and_full_name(joined)
        .groupBy("row_no", "rule_no")
        .agg(candidate, is_single)
    )


def _flag_rare_names(
    match_results: DataFrame, existing: DataFrame, table_row_count: int
) -> DataFrame:
    """For each row with a single candidate, flag whether the candidate's name ``is_rare`` in the department.

    Family and given names are assumed to be independent. The probability of each is its frequency among
    the other students, smoothed so that a name no other student has is less likely the longer it is.
    """

    def explode_features(family_column: str, given_column: str) -> Column:
        return posexplode(array("department_name", family_column, given_column)).alias(
            "kind", "text"
        )

    feature_hash = xxhash64("kind", "text").alias("trait")
    features = match_results.where("is_single").select(
        "row_no", explode_features("candidate.family", "candidate.given")
    )
    features = materialize(
        features.select("row_no", "kind", length("text").alias("letters"), feature_hash)
    )
    # Only students with several rows can be double-counted, so the rest skip the deduplication shuffle.
    duplicate_ids = materialize(
        existing.groupBy(KEY).count().where(col("count") > 1).select(KEY)
    )
    possible_duplicates, unique_rows = (
        df.select(KEY, explode_features("family", "given")).select(KEY, feature_hash)
        for df in split_by_bloom_filter(existing, duplicate_ids, KEY)
    )
    feature_counts = (
        possible_duplicates.distinct().union(unique_rows).groupBy("trait").count()
    )
    joined = skew_join(
        features, materialize_if_needed(feature_counts), on="trait", unique=True
    )
    probability = (col("count") - 1) / table_row_count + F.least(
        lit(1 / table_row_count), F.pow(0.5, "letters")
    )
    expected_collisions = product(
        when(col("kind") == 0, col("count")).otherwise(probability)
    )
    return joined.groupBy("row_no").agg(
        (expected_collisions <= MAX_EXPECTED_NAME_COLLISIONS).alias("is_rare")
    )


def _decide(match_results: DataFrame) -> DataFrame:
    def is_reliable_name_part(name_part: str) -> Column:
        candidate_part = col("candidate")[name_part]
        return (candidate_part == col(name_part)) | (
            length(candidate_part) >= MIN_FUZZY_MATCH_LETTERS
        )

    rule = get(lit(MATCH_RULES), "rule_no")
    candidate_id = when(col("is_single"), col("candidate")[KEY])
    is_reliable_name = (rule != "similar_name_same_department") | (
        is_reliable_name_part("family") & is_reliable_name_part("given")
    )
    is_confident = within_one_edit(col("id"), col("candidate.id")) | (
        col("is_rare") & is_reliable_name
    )
    evaluated = materialize(
        match_results.select(
            *STUDENT_COLUMNS,
            when(is_confident, candidate_id).alias("sure_id"),
            candidate_id.alias("candidate_st_id"),
            rule.alias("rule"),
        )
    )
    resolved_id = coalesce("sure_id", KEY)
    source_ids = (
        evaluated.where(trim(KEY) != "")
        .groupBy(KEY)
        .agg((F.min(resolved_id) != F.max(resolved_id)).alias("is_split"))
    )
    status = (
        when(col("rule").isNull(), "new")
        .when(col("candidate_st_id").isNull(), "ambiguous")
        .when(col("sure_id").isNull(), "review")
        .when(col("is_split"), "conflict")
        .otherwise("matched")
    )
    classified = skew_join(
        evaluated, source_ids.where("is_split"), on=KEY, how="left", unique=True
    )
    classified = classified.withColumn("status", status)
    matched_id = when(col("status") == "matched", col("sure_id")).alias("matched_st_id")
    return classified.select(
        *STUDENT_COLUMNS, "status", matched_id, "candidate_st_id", "rule"
    )
