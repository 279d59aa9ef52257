"""Predefined queries. Each applies one operator, with production settings, to a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.llm.chat_template import parse_turns, extract_masked_text
from feedwharf.llm.decontamination import flag_contaminated
from feedwharf.llm.embedding_dedup import cluster_by_cosine
from feedwharf.llm.jaccard_join import cluster_by_jaccard
from feedwharf.llm.language_id import identify_languages, train_language_profiles
from feedwharf.llm.packing import pack_batches
from feedwharf.llm.quality import score_quality
from feedwharf.llm.reply_trees import format_best_paths, turns_to_messages
from feedwharf.llm.site_templates import extract_main_text
from feedwharf.llm.tables import (
    TRAINING_TOKENIZER,
    read_table,
    read_texts,
    filter_trusted_documents,
)
from feedwharf.llm.token_counts import TokenizerFile, count_tokens
from feedwharf.llm.url_reputation import UrlRule, classify_urls
from feedwharf.llm.urls import url_path
from feedwharf.operators.joins import join_lookup

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to a length bucket and a position in a training batch."""
    return pack_batches(
        count_tokens(
            read_texts(spark, data_dir, "documents"),
            TokenizerFile.read(TRAINING_TOKENIZER),
        )
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_texts(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in a number maps to the document with that id, and counts as bad if that document is
    labelled low-quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    url_doc_id = F.regexp_extract(
        url_path("url"), r"/([0-9]+)(/|\.html)?$", 1
    ).try_cast("bigint")
    doc_flags = labels.select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    labelled_urls = join_lookup(
        pages.select("url", url_doc_id.alias("doc_id")), doc_flags, ["doc_id"]
    )
    return classify_urls(pages, labelled_urls, URL_RULES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 over 5-word shingles."""
    return cluster_by_jaccard(read_texts(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window."""
    counts = count_tokens(
        read_texts(spark, data_dir, "documents"), TokenizerFile.read(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_texts(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity >= 0.98."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return flag_contaminated(
        read_texts(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a model trained on the trusted documents, and flag which to keep."""
    docs = read_texts(spark, data_dir, "documents")
    return score_quality(
        docs, filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format flat transcripts, then parse the output into counts and checksums for auditing against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the text selected by the loss mask.
    """
    formatted = F.col("formatted")
    parsed = format_best_paths(turns_to_messages(turns)).select(
        F.col("tree_id").alias("conv_id"),
        parse_turns(formatted).alias("turns"),
        extract_masked_text(formatted, F.col("loss_spans")).alias("trained_on"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained_on").cast("bigint").alias("loss_chars"),
        F.sha2("trained_on", 256).alias("loss_sha256"),
        "formatted_chars",
    )
