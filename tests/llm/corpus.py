"""Synthetic documents and helpers for the corpus operator tests."""

import random

import duckdb

from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.dataset import table_path
from tests.support import arrow_to_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id row size lot shard score predicted secrets first digest class_id kept text_hash label features
    target taken copies offset start length vector kind place key json count payload""".split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words from a vocabulary of thousands."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sa",
        "ti",
        "vo",
        "den",
        "tor",
        "ish",
        "ent",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def generate_edge_case_documents():
    """Return documents covering nulls in every column, empty and very long texts, ties and duplicate rows."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "a"),
        (4, "one", "b"),
        (4, "one", "b"),
        (5, "  Zoë's \N{GRINNING FACE}\xa0ΟΔΟΣ e\u0301\x00 <|endoftext|> 2025\n", ""),
        (-(2**63), generate_text(1, 60_000), "b"),
        (2**63 - 1, "x" * 20_000, None),
        (None, generate_text(2, 30), "a"),
    ]


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = create_local_dataframe(spark, rows, schema)
    extra_columns = [
        f"'clash' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def select(dataset_path, query):
    """Run a DuckDB query against a dataset's corpus tables and return the rows as tuples."""
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages"):
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(dataset_path, table)}'"
        )
    return arrow_to_tuples(connection.sql(query).to_arrow_table())


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
