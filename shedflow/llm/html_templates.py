"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003. A token's *occurrence
vector* holds its count on each page of its host. Tokens with the same vector form an equivalence class.
A frequent class belongs to the host's template if it is *valid*: its tokens appear in the same order on all
pages, and it nests within the other classes. The remaining content fills the template's *slots*, and the
article is the slot that contains most of the host's prose.

Occurrence vectors are never materialized. Each is reduced to a fingerprint that is partially aggregated
before the shuffle, so the job tolerates arbitrary skew in the number of pages per host.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shedflow.llm.html_slots import Template, extract_article_text
from shedflow.llm.html_tokens import parse_page
from shedflow.llm.texts import iter_slices, encode_utf8
from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

_HOST = r"lower(regexp_extract(coalesce(url, ''), r'^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host"

_TOKEN_FIELDS = ("token", "parent", "occurrences", "place", "prose")
_ROLE_LISTS = ("fixed_texts", "rotating_slots", "repeating", "slots")
_TEMPLATE = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(_ROLE_LISTS, pa.list_(pa.int64())),
        "slot_weights": pa.list_(pa.float64()),
    }
)
# Sentinel ``prose`` value that distinguishes element tokens from text tokens.
_MARKUP = -1

# A slot holds rotating content (e.g. ads or teasers) if at least this fraction of its texts recur across pages
# and the average text appears on at least this many pages.
_ROTATING_SHARE, _ROTATING_REPEATS = 0.75, 4


def equivalence_classes(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return each host's frequent tokens, with ``class_id`` and ``is_ordered``, from ``(url, html)`` rows.

    A token is frequent if it appears on at least ``min_share`` of its host's pages; a text token must also appear on
    at least two pages. This bounds the rows per host by the average tokens per page divided by ``min_share``. The
    other columns hold the token's page and occurrence counts and, for an element, statistics on the texts it contains.
    """
    page_tokens = materialize_to_parquet(
        pages.selectExpr(_HOST, "xxhash64(url, html) AS page", "html")
        .where("host != ''")
        .select("host", "page", F.inline_outer(_tokenize_html(encode_utf8("html"))))
    )
    token_stats = materialize_to_parquet(
        page_tokens.groupBy("host", "token", "parent").agg(
            F.expr("count(*) AS pages"),
            F.expr("sum(occurrences) AS occurrences"),
            F.expr(
                "xxhash64(count(*), sum(occurrences), sum(hash(page, occurrences))) AS class_id"
            ),
            F.expr("max(prose) AS prose"),
        )
    )
    host_page_counts = token_stats.where("parent IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    candidate_tokens = lookup_join(
        token_stats.where(f"pages > 1 OR prose = {_MARKUP}"), host_page_counts, "host"
    )
    frequent_tokens = materialize_to_parquet(
        candidate_tokens.where(f"pages >= {min_share} * host_pages")
    )
    class_ordering = (
        lookup_join(
            page_tokens,
            frequent_tokens.select("host", "token", "class_id"),
            ["host", "token"],
        )
        .groupBy("host", "class_id", "page")
        .agg(
            F.expr(
                "xxhash64(sort_array(collect_set(struct(place, token))).token) AS order"
            )
        )
        .groupBy("host", "class_id")
        .agg(F.expr("min(order) = max(order) AS is_ordered"))
    )
    text_stats = (
        token_stats.where(f"prose != {_MARKUP}")
        .groupBy("host", F.col("parent").alias("token"))
        .agg(
            F.expr("count(*) AS texts"),
            F.expr("count_if(pages > 1) AS recurring_texts"),
            F.expr("sum(pages) AS showings"),
            F.expr("sum(prose) AS distinct_prose"),
            F.expr("sum(prose * occurrences) AS shown_prose"),
        )
    )
    enriched = lookup_join(
        frequent_tokens, text_stats, ["host", "token"], "left"
    ).fillna(0, text_stats.columns[2:])
    return enriched.join(class_ordering, ["host", "class_id"])


def deduce_templates(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Infer one template per host from its ``equivalence_classes``, using the same rules regardless of page count.

    A host whose pages are all duplicates of one another gets no template.
    """
    by_host = equivalence_classes(pages, min_share).groupBy("host")
    return materialize_to_parquet(
        by_host.applyInArrow(_build_template, from_arrow_schema(_TEMPLATE))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, hints: bool = True
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row, parsing the full HTML.

    The text consists of the article's blocks in document order, joined by blank lines, with character references
    decoded and whitespace collapsed; see ``html_slots`` for how blocks are selected. If ``hints`` is set, the
    page's tags and class names are also used to detect boilerplate.

    ``templates`` defaults to the templates inferred from ``pages``. A page without a template (e.g. one with a null
    URL) is treated as the only page of its host. Null or empty HTML yields an empty text, null and duplicate ids are
    preserved, and empty input yields empty output.
    """
    templates = deduce_templates(pages) if templates is None else templates

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, *template_columns: pa.Array) -> pa.Array:
        texts = []
        for html, *template_fields in zip(htmls, *template_columns):
            *roles, slots, weights = (field.as_py() or [] for field in template_fields)
            texts.append(
                extract_article_text(
                    _decode_html(html),
                    Template(*map(set, roles), dict(zip(slots, weights))),
                    hints,
                )
            )
        return pa.array(texts, pa.string())

    joined = lookup_join(
        pages.selectExpr("page_id", "url", "html", _HOST), templates, "host", "left"
    )
    text = extract(encode_utf8("html"), *_TEMPLATE.names[1:])
    return joined.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _decode_html(html: pa.Scalar) -> str:
    return html.as_py().decode("utf-8-sig", errors="replace")


def _tokenize_html(html: Column) -> Column:
    row_type = pa.list_(pa.struct([(name, pa.int64()) for name in _TOKEN_FIELDS]))

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name} bigint' for name in _TOKEN_FIELDS)}>>"
    )
    def count_tokens(htmls: pa.Array) -> pa.Array:
        chunk_counts = (
            [list(_count_tokens(_decode_html(html))) for html in chunk]
            for chunk in iter_slices(htmls)
        )
        return pa.concat_arrays([pa.array(counts, row_type) for counts in chunk_counts])

    return count_tokens(html)


def _count_tokens(html: str) -> Iterator[tuple]:
    page = parse_page(html)
    first_seen = {}
    counts = Counter()
    elements = (
        (elem.role, elem.parent and elem.parent.role, elem.place, _MARKUP)
        for elem in page.elements
    )
    texts = (
        (block.token, block.element.role, block.place, block.prose)
        for block in page.blocks
    )
    for token, *metadata in (*elements, *texts):
        first_seen.setdefault(token, metadata)
        counts[token] += 1
    return (
        (token, parent, counts[token], position, prose)
        for token, (parent, position, prose) in first_seen.items()
    )


def _build_template(frequent: pa.Table) -> pa.Table:
    """Build one host's template from its equivalence classes."""
    tokens = {row["token"]: row for row in frequent.to_pylist()}
    class_ids = {token: row["class_id"] for token, row in tokens.items()}

    def iter_ancestor_classes(token: int) -> Iterator[int]:
        while (token := tokens[token]["parent"]) in tokens:
            yield class_ids[token]

    # A text token is properly nested if it has an ancestor element in its own class. The paragraphs of a duplicated
    # article also share an occurrence vector, but their ancestors all belong to other classes.
    texts = {token for token, row in tokens.items() if row["prose"] != _MARKUP}
    non_nested = {
        class_ids[token]
        for token in texts
        if class_ids[token] not in iter_ancestor_classes(token)
    }
    fixed_texts = sorted(
        token
        for token in texts
        if tokens[token]["is_ordered"] and class_ids[token] not in non_nested
    )

    fixed_prose = Counter()
    for token in fixed_texts:
        fixed_prose[tokens[token]["parent"]] += (
            tokens[token]["prose"] * tokens[token]["occurrences"]
        )
    markup = {
        token: row
        for token, row in tokens.items()
        if token not in texts and class_ids[token] not in non_nested
    }
    slots = {token: row for token, row in markup.items() if row["texts"]}
    rotating = [
        token
        for token, slot in slots.items()
        if slot["recurring_texts"] >= _ROTATING_SHARE * slot["texts"]
        and slot["showings"] >= _ROTATING_REPEATS * slot["texts"]
    ]
    # If even the slot with the most distinct prose barely varies, the pages are duplicates of one another.
    main_slot = max(
        slots, key=lambda token: (slots[token]["distinct_prose"], token), default=None
    )
    if (
        main_slot is None
        or main_slot in rotating
        or 2 * fixed_prose[main_slot] > slots[main_slot]["shown_prose"]
    ):
        return _TEMPLATE.empty_table()
    repeating = [
        token
        for token, row in markup.items()
        if row["parent"] in tokens
        and row["occurrences"] > row["pages"]
        and class_ids[token] != class_ids[row["parent"]]
    ]
    weights = [
        (slot["shown_prose"] - fixed_prose[token]) / slot["pages"]
        for token, slot in slots.items()
    ]
    template = [
        frequent["host"][0].as_py(),
        fixed_texts,
        rotating,
        repeating,
        list(slots),
        weights,
    ]
    return pa.table([[value] for value in template], schema=_TEMPLATE)
