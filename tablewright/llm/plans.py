"""Corpus pipelines over a dataset directory with ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tablewright.llm.embedding_duplicates import embedding_classes
from tablewright.llm.html_text import extract_text
from tablewright.llm.mixing import MixConfig, plan_mix, word_count
from tablewright.llm.near_duplicates import near_duplicate_classes
from tablewright.llm.packing import tokenize_and_split, pack
from tablewright.llm.quality import QualityModel, score_quality, train_quality_model
from tablewright.llm.secret_scan import (
    RULES,
    find_secrets,
    labelled_tokens,
    learn_formats,
)
from tablewright.llm.tokens import Vocabulary
from tablewright.llm.warc import WarcArchive, resolve_revisits
from tablewright.runtime.scratch import scratch_folder
from tablewright.runtime.sizes import repartition_for_parallelism
from tablewright.sources.dataset import table_path

SOURCE_MIX = MixConfig(weights=(1, 2, 3))


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, and its connected component."""
    return embedding_classes(read_corpus_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece within the packed 2048-token sequences."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        documents,
        quality_model(documents, read_corpus_table(spark, data_dir, "labels")),
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    )
    return plan_mix(documents.withColumn("size", word_count(col("text"))), SOURCE_MIX)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the scratch folder, then read it back and return record metadata."""
    archive = WarcArchive(spark, scratch_folder(spark, "archive").path)
    records = archive.write(read_corpus_table(spark, data_dir, "pages")).records()
    metadata = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
    )
    return resolve_revisits(metadata, "payload_bytes").select(*columns)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based findings, plus all spans, including inferred ones."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(documents, learn_formats(labelled_tokens(documents))).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and similarity >= 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality classifier, holding out the labels of a deterministic 20% of ids for evaluation."""
    return train_quality_model(documents, labels.where(~_is_held_out()))


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with token ``ids`` and their checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack(_tokenize_documents(documents, tokenizer_dir))


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like ``build_packed_pieces``, but drop the token ids to avoid shuffling them."""
    return pack(_tokenize_documents(documents, tokenizer_dir).drop("ids"))


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = tokenize_and_split(documents, Vocabulary(path, end_id=1))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
