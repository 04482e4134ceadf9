"""Extract the main text of web pages using a wrapper induced per host from all of its pages.

A wrapper identifies the site's template text, the link-only slots, and the element with the most variable prose
across the site. These site-wide statistics distinguish a short article from a long comment next to it.

Each task pre-aggregates its pages into one partial wrapper per host, and the partials are merged in two stages.
Wrapper induction therefore never shuffles pages and is not affected by host skew.

If a host's wrapper is split, a second pass over its pages learns each term separately, and each page is joined to
only the terms it contains. No task has to load a large wrapper in full, and no terms are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import lru_cache
from itertools import groupby, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    sha2,
    struct,
    xxhash64,
)

from procurelens.llm.markup import HEADINGS, PROSE_TAGS, TEXT, Block, parse_page
from procurelens.llm.wrappers import (
    Term,
    bind_blocks_to_terms,
    dump_wrapper,
    generalise,
    load_wrapper,
    build_page_expression,
    index_terms_by_path,
)
from procurelens.operators.keyed import join_dimension, union_by_name
from procurelens.sources.checkpoints import materialize_as_parquet

_WRAPPER_SCHEMA = "host string, place string, wrapper binary, is_split boolean"
_TERMS_SCHEMA = "array<struct<place: string, wrapper: binary>>"
_ROOT_PATH = ""
_HOSTS_IN_MEMORY, _TERMS_IN_MEMORY = 128, 50_000
_MERGE_TASKS_PER_HOST = 256
# Score multipliers for prose inside `article` or `main`, next to the title, and in repeated records.
_DECLARED_BONUS = 4.0
_TITLE_BONUS = 3.0
_RECORD_DISCOUNT = 0.25
_MENU_LINK_DENSITY = 0.7
# Elements that label the content after them, often with identical text on every page.
_CAPTION_TAGS = HEADINGS - {"h1"} | {"caption", "thead", "th", "dt", "summary"}


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from the full `html`, one row per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a single space in document order.

    If `wrappers` (from `infer_wrappers`) is omitted, it is inferred from `pages`. A page whose host has no wrapper
    is scored on its own. Null or empty HTML, or a page without an article, yields an empty string. Pages without a
    usable URL are grouped under one host, and duplicate pages do not cause their article to be treated as template
    text. Other columns are ignored, and empty input yields empty output.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    host_pages = pages.select(
        "page_id", "url", _host_column(), make_valid_utf8("html").alias("html")
    )
    joined = join_dimension(
        host_pages,
        wrappers.filter(col("place") == _ROOT_PATH).select("host", "wrapper"),
        "host",
    )
    if wrappers.filter("is_split").isEmpty():
        joined = joined.withColumn("terms", lit(None).cast(_TERMS_SCHEMA))
    else:
        joined = join_dimension(
            joined.select("*", _page_hash_column()),
            _lookup_page_terms(host_pages, wrappers),
            "host",
            "page_hash",
        )
    extract_udf = arrow_udf(_extract_batch, "string")
    return joined.select(
        "page_id", "url", extract_udf("html", "wrapper", "terms").alias("text")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host` from `url` and `html`, serialised for `wrappers.load_wrapper`.

    The root row has an empty `place`. If it `is_split`, the host also has one row per term, keyed by its `place`.
    """
    host_pages = pages.select(_host_column(), make_valid_utf8("html").alias("html"))
    wrappers = _merge_partial_wrappers(
        host_pages.mapInArrow(_learn_wrappers, _WRAPPER_SCHEMA)
    )
    if wrappers.filter("is_split").isEmpty():
        return wrappers
    return union_by_name(
        wrappers,
        _merge_partial_wrappers(
            _filter_split_hosts(host_pages, wrappers).mapInArrow(
                _learn_terms, _WRAPPER_SCHEMA
            )
        ),
    )


def extract_page_text(html: str | None, wrapper: Term | dict[str, Term] | None) -> str:
    """Extract the article text of one page. Pass a split wrapper as a mapping from path to term."""
    page = parse_page(html)
    terms = bind_blocks_to_terms(build_page_expression(page), wrapper)
    path = _find_content_path(page, terms)
    if not path:
        return ""
    if articles := [block for block in path if block.tag == "article"]:
        return " ".join(
            _extract_prose(articles[-1].children, articles[-1], terms, in_article=True)
        )
    return " ".join(
        _extract_prose(
            _collect_article_blocks(path, terms), page, terms, in_article=False
        )
    )


def _host_column() -> Column:
    host = regexp_extract(
        make_valid_utf8("url"), r"^\s*(?:[^:/?#]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(host), lit("")).alias("host")


def _page_hash_column() -> Column:
    return sha2(coalesce("html", lit("")), 256).alias("page_hash")


def _merge_partial_wrappers(partials: DataFrame) -> DataFrame:
    for salt_cols in ([pmod(xxhash64("wrapper"), lit(_MERGE_TASKS_PER_HOST))], []):
        partials = partials.repartition(
            "host", "place", *salt_cols
        ).sortWithinPartitions("host", "place", "wrapper")
        partials = partials.mapInArrow(_merge_wrapper_batches, _WRAPPER_SCHEMA)
    return materialize_as_parquet(partials)


def _filter_split_hosts(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    return join_dimension(
        host_pages, wrappers.filter("is_split").select("host"), "host", how="left_semi"
    )


def _lookup_page_terms(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Look up the `terms` at the paths of each distinct page whose host has a split wrapper."""
    pages = _filter_split_hosts(host_pages, wrappers).select(
        "host", _page_hash_column(), "html"
    )
    paths = pages.mapInArrow(
        _list_term_paths, "host string, page_hash string, place string"
    )
    matched = join_dimension(paths, wrappers, "host", "place", how="inner")
    return matched.groupBy("host", "page_hash").agg(
        collect_set(struct("place", "wrapper")).alias("terms")
    )


def _list_term_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for host, page_hash, html in _iter_rows(batches):
        paths = list(index_terms_by_path(build_page_expression(parse_page(html))))
        yield pa.record_batch(
            {
                "host": [host] * len(paths),
                "page_hash": [page_hash] * len(paths),
                "place": paths,
            }
        )


def _learn_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expressions = (
        ((host, _ROOT_PATH), build_page_expression(parse_page(html)))
        for host, html in _iter_rows(batches)
    )
    return _aggregate_wrappers(expressions, _HOSTS_IN_MEMORY)


def _learn_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = (
        ((host, path), replace(term, children=[]))
        for host, html in _iter_rows(batches)
        for path, term in index_terms_by_path(
            build_page_expression(parse_page(html))
        ).items()
    )
    return _aggregate_wrappers(terms, _TERMS_IN_MEMORY)


def _merge_wrapper_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrappers = (
        ((host, path), load_wrapper(wrapper))
        for host, path, wrapper, _ in _iter_rows(batches)
    )
    return _aggregate_wrappers(wrappers, _HOSTS_IN_MEMORY)


def _aggregate_wrappers(
    expressions: Iterable[tuple[tuple[str, str], Term]], max_keys: int
) -> Iterator[pa.RecordBatch]:
    """Merge expressions into one wrapper per (host, path). A key may be emitted repeatedly if input is unsorted."""
    wrappers = {}

    def build_batch() -> pa.RecordBatch:
        rows = [
            (*key, dump_wrapper(term), term.is_split) for key, term in wrappers.items()
        ]
        return pa.record_batch(
            dict(zip(("host", "place", "wrapper", "is_split"), map(list, zip(*rows))))
        )

    for key, expression in expressions:
        if key not in wrappers and len(wrappers) >= max_keys:
            yield build_batch()
            wrappers.clear()
        wrappers[key] = generalise(wrappers.get(key), expression)
    if wrappers:
        yield build_batch()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _extract_batch(sources: pa.Array, wrappers: pa.Array, terms: pa.Array) -> pa.Array:
    load_root = lru_cache(_HOSTS_IN_MEMORY)(
        lambda payload: payload and load_wrapper(payload)
    )
    load_term = lru_cache(_TERMS_IN_MEMORY)(load_wrapper)
    term_maps = (
        {term["place"]: load_term(term["wrapper"]) for term in entries.as_py() or ()}
        for entries in terms
    )
    page_wrappers = (
        term_map or load_root(wrapper.as_py())
        for term_map, wrapper in zip(term_maps, wrappers)
    )
    texts = (
        extract_page_text(html.as_py(), wrapper)
        for html, wrapper in zip(sources, page_wrappers)
    )
    return pa.array(texts, pa.string(), size=len(sources))


def _find_content_path(page: Block, terms: dict[Block, Term]) -> tuple[Block, ...]:
    """Return the path from the root to the layout element with the most prose, averaged over the host's pages.

    Paragraphs, sections and plain `div`s that repeat like paragraphs contribute their full weight to their parent.
    Repeated records, such as comments, contribute a discounted weight.
    """
    parents = {}
    semantic_blocks = set()
    after_title = set()
    stack = [(None, page)]
    while stack:
        parent, block = stack.pop()
        parents[block] = parent
        if parent in semantic_blocks or block.tag in ("article", "main"):
            semantic_blocks.add(block)
        children = [child for child in block.children if not child.is_furniture]
        after_title.update(
            child for previous, child in pairwise(children) if previous.tag == "h1"
        )
        stack.extend((block, child) for child in children if child.tag != TEXT)

    scores, contributions = {}, {}
    for block, parent in reversed(parents.items()):
        term, slot_weights = terms[block], {}
        for child in block.children:
            slot = terms[child]
            if child.tag == TEXT:
                slot_weights[slot] = slot.chars / slot.pages * _is_content(block, slot)
            elif not child.is_furniture:
                slot_weights[slot] = max(
                    slot_weights.get(slot, 0), contributions[child]
                )
        weight = sum(slot_weights.values())
        if block.tag in PROSE_TAGS or not weight:
            is_record = block.tag == "li" and len(slot_weights) > 1
            contributions[block] = weight * (_RECORD_DISCOUNT if is_record else 1)
            continue

        score = weight * term.pages / term.occurrences
        score *= _DECLARED_BONUS if block in semantic_blocks else 1
        score *= (
            _TITLE_BONUS
            if parent and (block.holds_title or block in after_title)
            else 1
        )
        scores[block] = score
        is_prose = (
            block.tag == "section"
            or term.is_repeated
            and all(child.tag == TEXT for child in block.children)
        )
        contributions[block] = (
            weight if is_prose else weight * _RECORD_DISCOUNT * term.is_repeated
        )

    ancestors = [max(scores, key=scores.get, default=None)]
    while ancestors[-1]:
        ancestors.append(parents[ancestors[-1]])
    return tuple(reversed(ancestors[:-1]))


def _collect_article_blocks(
    path: tuple[Block, ...], terms: dict[Block, Term]
) -> list[Block]:
    """Collect the blocks of an article that has no `article` tag, given the `path` to its top-scoring element.

    Includes that element, the other body blocks under its title, and siblings with the same label. If the element
    is unnamed, those siblings must also be contiguous with it.
    """
    if len(path) == 1:
        return list(path)
    best, parent = path[-1], path[-2]
    siblings = [
        block
        for block in parent.children
        if not block.is_furniture or _has_page_specific_title(block, terms)
    ]
    runs = [list(run) for _, run in groupby(siblings, lambda block: block.label)]
    is_named = "." in best.label
    selected = {
        block
        for run in runs
        if best in run or is_named and run[0].label == best.label
        for block in run
    }

    best_index = siblings.index(best)
    title_indices = [
        index for index, block in enumerate(siblings[:best_index]) if block.holds_title
    ]
    if (
        title_indices
        and not best.holds_title
        and _is_title(siblings[title_indices[-1]], terms)
    ):
        selected.update(
            [
                siblings[title_indices[-1]],
                *filter(_is_body_text, siblings[title_indices[-1] : best_index]),
            ]
        )
        if title_indices[-1] == 0 and len(path) > 2:
            # Unlike comments, trailing body blocks appear on every page that has the top-scoring element.
            is_body = {
                block: terms[block].pages >= terms[best].pages
                for block in siblings
                if _is_body_text(block)
            }
            selected.update(takewhile(is_body.get, siblings[best_index + 1 :]))
    return [block for block in parent.children if block in selected]


def _is_title(block: Block, terms: dict[Block, Term]) -> bool:
    """Return whether a block is an `h1`, a container holding only an `h1`, or the article's header."""
    while block.tag != "h1" and len(block.children) == 1 and not block.is_furniture:
        block = block.children[0]
    return block.tag == "h1" or _has_page_specific_title(block, terms)


def _has_page_specific_title(block: Block, terms: dict[Block, Term]) -> bool:
    """Return whether a block is a header whose title varies across pages, unlike a site name."""
    return any(
        terms[text].digest is None
        for title in _find_header_titles(block)
        for text in _collect_text_blocks(title)
    )


def _find_header_titles(block: Block) -> list[Block]:
    titles = []
    stack = [block] if block.holds_title and "header" in block.label.lower() else []
    while stack:
        node = stack.pop()
        if node.tag == "h1":
            titles.append(node)
        else:
            stack.extend(
                child for child in reversed(node.children) if child.holds_title
            )
    return titles


def _is_body_text(block: Block) -> bool:
    """Return whether a block is prose, or a prose-only container starting with `p`, `h2` or `blockquote`."""
    tags = [child.tag for child in block.children if not child.is_furniture]
    return (
        block.tag in PROSE_TAGS
        or bool(tags)
        and tags[0] in ("p", "h2", "blockquote")
        and PROSE_TAGS.issuperset(tags)
    )


def _extract_prose(
    blocks: list[Block], container: Block, terms: dict[Block, Term], in_article: bool
) -> list[str]:
    """Extract the article's text fragments from `blocks` in document order.

    A header contributes only its title. A caption is kept if the content it labels is kept, even if the caption
    is template text. A nested `article` is skipped as a comment or teaser.
    """
    reversed_texts = []
    counts_at_sibling = {}
    stack = [(container, block) for block in blocks]
    while stack:
        parent, block = stack.pop()
        next_sibling_has_text = len(reversed_texts) > counts_at_sibling.get(
            parent, len(reversed_texts)
        )
        counts_at_sibling[parent] = len(reversed_texts)
        if block.tag == TEXT:
            texts = [block.text] if _is_content(parent, terms[block]) else []
        elif block.is_furniture:
            titles = (
                _find_header_titles(block)
                if in_article or _has_page_specific_title(block, terms)
                else []
            )
            texts = [
                text.text for title in titles for text in _collect_text_blocks(title)
            ]
        elif in_article and block.tag == "article":
            texts = []
        elif (
            next_sibling_has_text
            and _is_caption(block)
            or in_article
            and block.tag == "h1"
        ):
            texts = [text.text for text in _collect_text_blocks(block)]
        else:
            texts = []
            stack.extend((block, child) for child in block.children)
        reversed_texts.extend(reversed(texts))
    return reversed_texts[::-1]


def _is_caption(block: Block) -> bool:
    return (
        block.tag in _CAPTION_TAGS
        or block.tag == "tr"
        and all(cell.tag == "th" for cell in block.children)
    )


def _collect_text_blocks(block: Block) -> list[Block]:
    text_blocks, stack = [], [block]
    while stack:
        node = stack.pop()
        if node.tag == TEXT:
            text_blocks.append(node)
        stack.extend(
            child for child in reversed(node.children) if not child.is_furniture
        )
    return text_blocks


def _is_content(parent: Block, slot: Term) -> bool:
    """Return whether a slot is neither template text nor a menu (mostly links, outside paragraphs and headings)."""
    is_menu = (
        slot.link_chars > _MENU_LINK_DENSITY * slot.chars
        and parent.tag != "p"
        and parent.tag not in HEADINGS
    )
    return not (is_menu or slot.is_constant())
