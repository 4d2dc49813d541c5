"""Extract the main text of web pages by removing the template content that each site repeats across its pages."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    when,
)
from xxhash import xxh3_64_intdigest

from holdfast.llm.joins import salted_join
from holdfast.llm.page_blocks import parse_page
from holdfast.llm.words import make_text_udf
from holdfast.runtime import materialize

# Broadcast the templates if they total at most this many subtrees (about 16 MB), to avoid shuffling the pages.
MAX_BROADCAST_SUBTREES = 1_000_000


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's distinct pages that must contain a subtree for it to count as template.

    Thresholds are higher inside the article, because sites also republish the same paragraphs in many versions.
    """

    min_pages: int = 3
    min_share: float = 0.4
    min_article_pages: int = 5
    min_article_share: float = 0.8


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``host`` and ``template``, the digests of its recurring subtrees, for each host that has any.

    Pages are deduplicated by text so that copies of an article are not mistaken for template content. The minimum
    share limits a template to a few times the size of the host's average page, regardless of the host's page count.
    """
    fingerprint_udf = make_text_udf(
        _fingerprint_pages,
        "content long, subtrees array<struct<digest long, in_article boolean>>",
    )
    with_host = pages.select(_host().alias("host"), "html").dropna()
    fingerprints = with_host.select(
        "host", fingerprint_udf("html").alias("page")
    ).select("host", "page.*")
    distinct_pages = materialize(
        fingerprints.groupBy("host", "content").agg(F.max("subtrees").alias("subtrees"))
    )
    counts = (
        distinct_pages.select("host", inline("subtrees"))
        .groupBy("host", "digest", "in_article")
        .count()
    )
    min_pages = when(col("in_article"), thresholds.min_article_pages).otherwise(
        thresholds.min_pages
    )
    min_share = when(col("in_article"), thresholds.min_article_share).otherwise(
        thresholds.min_share
    )

    hosts = distinct_pages.groupBy("host").agg(count("*").alias("n_pages"))
    frequent = salted_join(
        counts.filter(col("count") >= min_pages),
        hosts,
        ["host"],
        "digest",
        counted_in="n_pages",
    )
    template_subtrees = frequent.filter(col("count") >= min_share * col("n_pages"))
    return materialize(
        template_subtrees.groupBy("host").agg(collect_set("digest").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame, max_broadcast: int = MAX_BROADCAST_SUBTREES
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` (template blocks removed) for each row.

    ``text`` is the remaining blocks joined with newlines. Boilerplate identified by the page's own markup is removed
    in addition to the template, since ads and comments vary from page to page.

    Null html yields empty text, and no template is applied if the url is null or has no host. Duplicate rows and null
    ids are processed like any other row, and extra columns are ignored.
    """
    with_host = pages.select("page_id", "url", "html", _host().alias("host"))
    if (templates.agg(F.sum(size("template"))).first()[0] or 0) <= max_broadcast:
        joined = with_host.join(broadcast(templates), "host", "left")
    else:
        joined = salted_join(
            with_host, templates, ["host"], spread_by="page_id", how="left"
        )
    schema = (
        pages.select("page_id", "url")
        .schema.add("text", "string")
        .add("n_template_blocks", "long")
    )
    return joined.select("page_id", "url", "html", "template").mapInArrow(
        _strip_templates, schema
    )


def _host() -> Column:
    host = regexp_extract(
        lower("url"), r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return nullif(host, lit(""))


def _fingerprint_pages(htmls: pa.Array) -> dict:
    pages = [parse_page(html) for html in htmls.to_pylist()]
    return {
        "content": [xxh3_64_intdigest(page.text.encode()) >> 1 for page in pages],
        "subtrees": [sorted(page.subtrees.items()) for page in pages],
    }


def _strip_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed_counts = [], []
        for html, template in zip(batch["html"], batch["template"]):
            page = parse_page(html.as_py() or "", set(template.as_py() or ()))
            texts.append(page.text)
            removed_counts.append(page.n_template_blocks)
        result = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield result.append_column(
            "n_template_blocks", pa.array(removed_counts, pa.int64())
        )
