"""Build a training batch plan from raw documents: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and fits any
statistics it needs on its full input. Every stage except the last returns the retained documents with the
``DOCUMENT_COLUMNS``. Other columns and rows with a null id are dropped, and rows are deduplicated by id, keeping the
greatest row. Null text is treated as empty, a null language as unlabelled, and nulls in other columns pass through.
Texts are never truncated, and each operator documents its own tie-breaking. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.llm.decontamination import flag_contaminated
from feedwharf.llm.frames import STEP_SETTINGS, deduplicate_by_id
from feedwharf.llm.jaccard_join import cluster_by_jaccard
from feedwharf.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_profiles,
)
from feedwharf.llm.packing import pack_batches
from feedwharf.llm.quality import score_quality
from feedwharf.llm.tables import (
    TRAINING_TOKENIZER,
    read_table,
    read_texts,
    filter_trusted_documents,
)
from feedwharf.llm.token_counts import TokenizerFile, count_tokens
from feedwharf.operators.joins import join_unique
from feedwharf.scratch import materialize, new_scratch_path
from feedwharf.session import session_settings

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum probability of the predicted language for a document to be kept.
MIN_LANGUAGE_SCORE = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are perplexity outliers within their language, have no words or are repetitive."""
    scores_df = score_quality(
        docs, filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )
    return _exclude_rejected(docs, scores_df.filter(~F.col("kept")))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified confidently.

    If no document has a language label, no profiles can be trained and all documents are kept.
    """
    profiles = train_language_profiles(docs)
    is_low_confidence = (F.col("lang_pred") == UNDETERMINED) | (
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_rejected(
        docs,
        identify_languages(docs, profiles).filter(
            is_low_confidence & F.lit(bool(profiles))
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Documents without words never match."""
    return _exclude_rejected(
        docs, cluster_by_jaccard(docs).filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents without words are never flagged."""
    return _exclude_rejected(
        docs,
        flag_contaminated(docs, read_table(spark, sf_dir, "benchmark")).filter(
            F.col("contaminated")
        ),
    )


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a batch. A document without tokens gets a row with no batch."""
    return pack_batches(count_tokens(docs, TokenizerFile.read(TRAINING_TOKENIZER)))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_texts(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    with session_settings(docs.sparkSession, STEP_SETTINGS):
        rejected_df = materialize(rejected_df.select("doc_id"))
    return join_unique(
        deduplicate_by_id(docs, *DOCUMENT_COLUMNS), rejected_df, ["doc_id"], "left_anti"
    )
