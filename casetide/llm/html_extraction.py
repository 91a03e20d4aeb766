"""Extract the main text of web pages by inferring each host's template (after Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens that a template emits
together have equal vectors, so they form an equivalence class. The frequent classes are nested into
a template, and the article is extracted from the template's slots.

The vectors are compared through checksums that are partially aggregated before the shuffle, so a host's
data is never collected in one place. Pages are shuffled at most once, for the join with their templates.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import Batches, chunks
from casetide.llm.html_slots import TokenRole, Slots, Template
from casetide.llm.html_tokens import parse_page
from casetide.operators.groups import look_up
from casetide.workspace import materialise

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#:]*)"
_OCCURRENCE_COLUMNS = ("host", "page", "token", "count", "position", "weight")
_CHECKSUM_RANGE = 1 << 24


def extract_articles(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Return the id, url and article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space. An
    equivalence class is part of the template if it occurs on at least ``min_pages`` pages and ``min_share``
    of its host's pages; a page without a template is scored on its own slots only.

    Null pages, empty pages and pages without an article produce empty text. Malformed or very long pages
    are parsed in full. Pages without a url are grouped as one host. Ids are passed through, and rows are
    not deduplicated. Other columns are ignored; empty input returns an empty result.
    """
    host = F.xxhash64(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)))
    html = F.make_valid_utf8(F.coalesce("html", F.lit("")))
    pages_with_host = pages.select(
        "page_id", "url", host.alias("host"), html.alias("html")
    )
    templates = materialise(deduce_templates(pages_with_host, min_pages, min_share))
    schema = pages_with_host.select("page_id", "url").schema.add("text", "string")
    return pages_with_host.join(templates, "host", "left").mapInArrow(
        _extract_article_batches, schema
    )


def deduce_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return the frequent ``classes`` containing markup per ``host``, as ordered lists of tokens and slot weights.

    Template size is bounded by the average number of tokens per page divided by ``min_share``.
    """
    keyed_pages = pages.select(
        "host", F.xxhash64("page_id", "url", "html").alias("page"), "html"
    )
    occurrences = keyed_pages.mapInArrow(
        _count_token_occurrences,
        ", ".join(f"{name} BIGINT" for name in _OCCURRENCE_COLUMNS),
    )
    token_stats = (
        occurrences.groupBy("host", "token")
        .agg(
            F.count("*").alias("support"),
            F.sum(F.pmod(F.xxhash64("page", "count"), F.lit(_CHECKSUM_RANGE))).alias(
                "vector"
            ),
            F.sum("position").alias("position"),
            F.sum("weight").alias("weight"),
        )
        .filter(F.col("support") >= min_pages)
    )
    member = F.struct(
        "position", "token", (F.zeroifnull("weight") / F.col("support")).alias("weight")
    )
    return (
        look_up(token_stats, pages.groupBy("host").count(), ["host"])
        .filter(F.col("support") >= min_share * F.col("count"))
        .groupBy("host", "support", "vector")
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.count("weight").alias("elements"),
        )
        .filter(F.col("elements") > 0)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("members")).alias("classes"))
    )


def _count_token_occurrences(batches: Batches) -> Batches:
    """Emit one row per page and distinct token. The weight is null for tokens that are not elements."""
    for chunk in chunks(batches):
        rows = []
        for host, page_key, html in zip(*chunk.to_pydict().values(), strict=True):
            page = parse_page(html)
            weights = dict.fromkeys((element.token for element in page.elements), 0)
            weights.update(
                (slot.token, weight) for slot, weight in Slots(page).weights.items()
            )
            counts = enumerate(Counter(page.tokens).items())
            rows += [
                (host, page_key, token, count, position, weights.get(token))
                for position, (token, count) in counts
            ]
        if rows:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                _OCCURRENCE_COLUMNS,
            )


def _extract_article_batches(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        templates: dict[int, Template] = {}
        texts = []
        for row_index, (host, html) in enumerate(
            zip(chunk["host"].to_pylist(), chunk["html"].to_pylist(), strict=True)
        ):
            if host not in templates:
                templates[host] = _build_template(
                    chunk["classes"][row_index].as_py() or []
                )
            texts.append(Slots(parse_page(html)).article(templates[host]))
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _build_template(classes: list[list[dict]]) -> Template:
    return {
        member["token"]: TokenRole(group, rank, len(members), member["weight"])
        for group, members in enumerate(classes)
        for rank, member in enumerate(members)
    }
