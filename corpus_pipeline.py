"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablewright.llm.mixing import mix_documents
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.plans import (
    SOURCE_MIX,
    build_packed_pieces,
    quality_model,
    read_corpus_table,
)
from tablewright.llm.quality import drop_low_quality
from tablewright.llm.secret_scan import labelled_tokens, learn_formats, redact_secrets
from tablewright.runtime.scratch import leaving_only_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labels. Keep all if there are no labels."""
    return drop_low_quality(
        docs, quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials matched by rules or inferred formats. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(
        redact_secrets(docs, learn_formats(labelled_tokens(docs)))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Documents with no words are dropped."""
    return _recompute_n_chars(mix_documents(docs, SOURCE_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated rows, into 2048-token sequences.

    Each output row is a chunk with its token ``ids``, ``sequence_id`` and ``offset``, which is all
    ``assemble_sequences`` needs to build one padded row per sequence.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@leaving_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = leaving_only_result(stage)(spark, docs, sf_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
