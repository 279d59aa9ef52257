"""Check the built-in corpus queries on the sample tables against reference computations and held-out labels."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from feedwharf.llm import queries, sql
from feedwharf.llm.tables import TRAINING_TOKENIZER
from feedwharf.llm.token_counts import TokenizerFile
from tests.support.compare import assert_same_rows, run_sql

QUERY_NAMES = """document_quality near_duplicate_documents contaminated_documents document_languages document_token_counts
    length_bucket_batches near_duplicate_embeddings page_main_texts url_verdicts""".split()


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return results by query name. Queries run concurrently because one leaves most cores idle on small tables."""

    def run_query(name):
        return getattr(queries, name)(spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(QUERY_NAMES, pool.map(run_query, QUERY_NAMES)))


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


def merge_one_to_one(result, source_df):
    merged = source_df.merge(
        result.to_pandas(),
        on=source_df.columns[0],
        validate="one_to_one",
        suffixes=("", "_found"),
    )
    assert len(merged) == len(source_df) == len(result)
    return merged


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("near_duplicate_documents", sql.NEAR_DUPLICATE_DOCUMENTS),
        ("near_duplicate_embeddings", sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_near_duplicates_match_reference_sql(results, data_dir, name, statement):
    expected = run_sql(statement, data_dir)
    assert results[name].schema.names == expected.schema.names
    assert_same_rows(results[name], expected)


def test_token_counts_match_full_text_tokenization(results, table):
    docs = merge_one_to_one(results["document_token_counts"], table("documents"))
    assert docs.n_tokens.tolist() == TokenizerFile.read(
        queries.COUNTING_TOKENIZER
    ).load()(docs.text.tolist())
    assert docs.over_limit.any() and docs.over_limit.equals(docs.n_tokens > 2048)


def test_batches_contain_all_tokens_with_low_padding_overhead(results, table):
    docs = table("documents").sort_values("doc_id")
    plan = results["length_bucket_batches"].to_pandas()
    lengths = TokenizerFile.read(TRAINING_TOKENIZER).load()(docs.text.tolist())
    assert plan.groupby("doc_id").n_tokens.sum().tolist() == lengths
    assert plan.n_tokens.sum() > 0.9 * plan.padded_length.sum()


def test_extracted_text_matches_article_content(results, table):
    pages = merge_one_to_one(results["page_main_texts"], table("pages"))
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages.html
    )
    assert pages.text.tolist() == [
        " ".join(html.unescape(re.sub("<.*?>", " ", text)).split()) for text in articles
    ]


def test_every_url_is_classified_using_host_labels(results, table):
    pages = merge_one_to_one(results["url_verdicts"], table("pages"))
    should_block = pages.url.str.contains(
        r"(?<!www)\.example\.com/en/|\.net/(?:es|fr)/"
    )
    assert should_block.any() and should_block.equals(pages.verdict == "block")
    assert (pages.n_labelled > 0).mean() > 0.5


def test_held_out_languages_are_identified(results, table):
    docs = merge_one_to_one(results["document_languages"], table("documents"))
    assert docs.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs.doc_id
    ]
    assert (docs.lang == docs.lang_pred)[docs.held_out].mean() > 0.98


def test_documents_are_flagged_iff_they_contain_a_benchmark_item(results, table):
    docs, items = (
        merge_one_to_one(results["contaminated_documents"], table("documents")),
        table("benchmark").text,
    )

    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(item) for item in items]
    assert docs.contaminated.any()
    assert docs.contaminated.tolist() == [
        any(item in text for item in items) for text in map(normalize_text, docs.text)
    ]


def test_keeps_high_quality_and_rejects_most_low_quality_documents(results, table):
    docs = merge_one_to_one(results["document_quality"], table("documents")).merge(
        table("labels")
    )
    # Toxic documents are excluded from training, so the high-quality ones form a held-out set.
    assert docs.kept[(docs.quality == 1) & (docs.toxic == 1)].mean() > 0.97
    assert docs.kept[docs.quality == 0].mean() < 0.1
