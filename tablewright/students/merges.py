"""Three strategies for merging the nested change feed into the students table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.functions.nulls import all_not_null
from tablewright.functions.ordering import (
    desc_sort_key,
    asc_sort_key,
    timestamp_desc_sort_key,
)
from tablewright.operators.joins import anti_join, skew_join
from tablewright.operators.merge import first_per_key, upsert
from tablewright.operators.nested import flatten
from tablewright.operators.stack import union_all
from tablewright.students.departments import with_department_name
from tablewright.students.records import KEY


def merge_with_contacts(
    students: DataFrame, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Upsert the changes and add their flattened contact fields to the schema. Array fields are dropped."""
    enriched_df = with_department_name(
        changes.select(KEY, "name", "department", "contact"), departments
    )
    return upsert(
        students, flatten(enriched_df.drop("department"), explode_arrays=False), KEY
    )


def merge_keeping_unknown(
    students: DataFrame, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Upsert all changes, including those with an unknown department.

    ``merge_action`` is 'kept', 'updated' or 'inserted'. For updated and inserted rows,
    ``department_known`` indicates whether the department code was found.
    """
    existing_keys = (
        students.select(KEY).distinct().withColumn("merge_action", lit("updated"))
    )
    tagged_df = skew_join(
        changes.select(KEY, "name", "department"),
        existing_keys,
        on=KEY,
        how="left",
        unique=True,
    )
    delta_df = with_department_name(tagged_df, departments, how="left").drop(
        "department"
    )
    unchanged_df = anti_join(students, changes, KEY).withColumns(
        {"department_known": lit(None).cast("boolean"), "merge_action": lit("kept")}
    )
    return union_all(
        [unchanged_df, delta_df.fillna({"merge_action": "inserted"})], by_name=True
    )


def merge_latest(
    students: DataFrame, changes: DataFrame, departments: DataFrame
) -> DataFrame:
    """Merge the changes and keep the latest row per student, with its ``change_id`` and ``changed_at``.

    The result can be the target of further merges: late or replayed changes do not overwrite newer rows.
    Any change takes precedence over a row without change metadata. Rows with a null ID are dropped.
    """
    updates = with_department_name(
        changes.select(KEY, "name", "department", "change_id", "changed_at"),
        departments,
    )
    candidates = union_all([students, updates.drop("department")], by_name=True).where(
        all_not_null(KEY)
    )
    return first_per_key(
        candidates,
        [KEY],
        timestamp_desc_sort_key(col("changed_at")),
        desc_sort_key(col("change_id")),
        asc_sort_key(col("name")),
        asc_sort_key(col("department_name")),
    )
