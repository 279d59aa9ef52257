"""Extract the main text of web pages by removing each site's template (boilerplate).

The first pass hashes every element subtree of every page. Spark counts the distinct articles per host and hash, and a
second pass removes the recurring subtrees. Only hashes are aggregated, so hosts can be any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.llm.frames import deduplicate_by_id, workspace
from feedwharf.llm.page_text import Page
from feedwharf.llm.urls import url_host
from feedwharf.operators.joins import join_lookup, join_unique
from feedwharf.scratch import WorkFolder, materialize

# Maximum number of pages a task holds as Python objects at a time.
PAGE_BATCH_SIZE = 500


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, *, fixed_share: float = 0.8
) -> DataFrame:
    """Extract the article text of each page (``page_id``, ``url``, ``html``), stripping the site template and markup.

    A subtree is part of the template if it appears on at least ``min_pages`` pages of its host, regardless of size.
    Pages with the same article count once, so duplicate pages keep their content. Inside an article, a subtree is
    removed only if it appears on at least ``fixed_share`` of the pages. Elements marked up as menus, ads, forms or
    comments are removed even if they do not recur.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` (in code points) and ``template_chars`` (characters removed as
    recurring). Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. A page whose URL has no
    host is treated as its own site. Null and duplicate ids, extra columns and empty input follow the package
    conventions.
    """
    if min_pages < 2 or fixed_share < 0:
        raise ConfigurationError(
            "A template recurs on two pages or more, and the fixed share is not negative"
        )
    host = F.nullif(url_host("url"), F.lit(""))
    pages = deduplicate_by_id(pages, "page_id", "url", "html").withColumns(
        {
            "site": F.xxhash64(F.coalesce(host, F.concat(F.lit("/"), "page_id"))),
            "html": F.coalesce("html", F.lit("")),
        }
    )
    with workspace(pages.sparkSession, "templates") as work:
        schema = "page_id bigint, site bigint, article bigint, subtrees array<bigint>"
        page_hashes = work.store(pages.drop("url").mapInArrow(_hash_subtrees, schema))
        templates = _find_templates(page_hashes, min_pages, work)
        templates = work.store(
            templates.select(
                "subtree", (F.col("share") >= fixed_share).alias("is_fixed")
            )
        )
        subtrees_to_remove = materialize(
            join_lookup(
                page_hashes.select("page_id", F.explode("subtrees").alias("subtree")),
                templates,
                ["subtree"],
            )
            .groupBy("page_id")
            .agg(
                F.collect_list("subtree").alias("recurring"),
                F.collect_list(F.when(F.col("is_fixed"), F.col("subtree"))).alias(
                    "fixed"
                ),
            )
        )
    joined = join_unique(pages, subtrees_to_remove, ["page_id"], "left")
    texts = joined.mapInArrow(
        _delete_templates,
        "page_id bigint, url string, text string, template_chars bigint",
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "template_chars",
    )


def _find_templates(
    page_hashes: DataFrame, min_pages: int, work: WorkFolder
) -> DataFrame:
    """Return each ``subtree`` seen with at least ``min_pages`` distinct articles, and their ``share`` of the site."""
    article_count = F.count_distinct("article")
    site_totals = (
        page_hashes.groupBy("site")
        .agg(article_count.alias("on_site"))
        .filter(F.col("on_site") >= min_pages)
    )
    recurring = (
        page_hashes.select("site", "article", F.explode("subtrees").alias("subtree"))
        .groupBy("site", "subtree")
        .agg(article_count.alias("articles"))
        .filter(F.col("articles") >= min_pages)
    )
    with_totals = join_lookup(work.store(recurring), work.store(site_totals), ["site"])
    return with_totals.withColumn("share", F.col("articles") / F.col("on_site"))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, PAGE_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), PAGE_BATCH_SIZE)
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    sites = batch["site"].to_numpy().view(np.uint64).tolist()
    return (Page(html.as_py(), site) for html, site in zip(batch["html"], sites))


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        subtree_hashes, article_hashes = [], []
        for page in _parse_pages(batch):
            subtree_hashes.append(
                sorted({element.digest for element in page.subtrees()})
            )
            article_hashes.append(
                xxhash.xxh3_64_intdigest(page.article_text().encode())
            )
        columns = {
            "article": pa.array(article_hashes, pa.uint64()).view(pa.int64()),
            "subtrees": pa.array(subtree_hashes, pa.list_(pa.uint64())).view(
                pa.list_(pa.int64())
            ),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "site": batch["site"], **columns}
        )


def _delete_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        hashes = (
            batch[name].cast(pa.list_(pa.uint64()), safe=False).to_pylist()
            for name in ("recurring", "fixed")
        )
        template_chars, texts = [], []
        for page, recurring, fixed in zip(_parse_pages(batch), *hashes):
            template_chars.append(
                page.delete_template(set(recurring or ()), set(fixed or ()))
            )
            texts.append(page.article_text())
        columns = {
            "text": pa.array(texts, pa.string()),
            "template_chars": pa.array(template_chars, pa.int64()),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **columns}
        )
