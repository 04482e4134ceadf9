"""Wrappers: union-free regular expressions over the tokens of a site's pages, generalised one page at a time.

The approach follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page is converted to an expression
and aligned with the wrapper. On a mismatch, the wrapper is generalised just enough to match the page:

- differing text turns a constant into a *slot*;
- consecutive repeats of a token sequence become a *repeated* group;
- any other token missing from one side becomes *optional*.

Two wrappers are merged in the same way, so each task can learn independently from its own pages.

A wrapper too large to align and ship with every page is *split*. Its terms are then matched by their path in the
page, so each can be learned and looked up independently, and the result does not depend on page order.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import islice

from procurelens.llm.markup import TEXT, Block

# Text is treated as a template constant once it appears unchanged in this many distinct articles.
_MIN_ARTICLES_FOR_CONSTANT = 3
_MAX_REPEAT_PERIOD = 4
# Wrappers above this size are split into individual terms.
MAX_TERMS = 2000


@dataclass(eq=False)
class Term:
    """An element or text node of a wrapper, with statistics from the pages seen so far.

    A term with `is_joined` set forms a repeated group with its previous sibling; each group member is optional.
    While the text has never varied, `digest` is its checksum and `articles` holds the checksums of the first few
    articles it appeared in. In a single-page expression, `blocks` holds the term's source blocks.
    """

    tag: str
    label: str
    children: list[Term]
    chars: int = 0
    link_chars: int = 0
    occurrences: int = 1
    pages: int = 1
    digest: int | None = None
    articles: list[int] = field(default_factory=list)
    is_optional: bool = False
    is_repeated: bool = False
    is_joined: bool = False
    is_split: bool = False
    blocks: list[Block] = field(default_factory=list)

    def is_constant(self) -> bool:
        """Return whether this term is constant template text rather than a slot."""
        return (
            self.digest is not None and len(self.articles) >= _MIN_ARTICLES_FOR_CONSTANT
        )

    def walk(self) -> list[Term]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms.extend(term.children)
        return terms

    def expression(self) -> str:
        """Render the wrapper in regular-expression notation, with `#text` for slots and `#fixed` for constants."""
        rendered = {}
        for term in reversed(self.walk()):
            if term.tag == TEXT:
                rendered[term] = "#fixed" if term.is_constant() else TEXT
                continue
            parts = []
            for group in _group_terms(term.children):
                members = [
                    _apply_quantifier(
                        rendered.pop(child), child, child.is_optional or len(group) > 1
                    )
                    for child in group
                ]
                parts.append(f"({''.join(members)})+" if len(group) > 1 else members[0])
            rendered[term] = f"<{term.label}>{''.join(parts)}</{term.tag}>"
        return rendered[self]


def build_page_expression(page: Block) -> Term:
    """Build the most specific wrapper that matches a single page."""
    blocks = [page]
    term_by_block = {}
    longest_text = {}
    for block in blocks:
        blocks.extend(block.children)
    for block in reversed(blocks):
        children, longest_text[block] = [], block.text
        for child in block.children:
            children.append(term_by_block.pop(child))
            _collapse_tandem_repeat(children)
            if not child.is_furniture and len(longest_text[child]) > len(
                longest_text[block]
            ):
                longest_text[block] = longest_text[child]
        term_by_block[block] = Term(
            block.tag,
            block.label,
            children,
            block.chars,
            block.link_chars,
            blocks=[block],
        )
    root = term_by_block[page]
    terms = root.walk()
    # Fingerprint the article by its titles and longest text, so surrounding boilerplate has no effect.
    titles = [block for term in terms if term.tag == "h1" for block in term.blocks]
    article_hash = zlib.crc32(
        " ".join(
            dict.fromkeys(longest_text[block] for block in [page, *titles])
        ).encode()
    )
    for term in (term for term in terms if term.tag == TEXT):
        term.digest, term.articles = zlib.crc32(
            " ".join(block.text for block in term.blocks).encode()
        ), [article_hash]
    return root


def generalise(wrapper: Term | None, other: Term) -> Term:
    """Generalise `wrapper` to also match the pages of `other`. Both inputs may be mutated and must not be reused.

    Above `MAX_TERMS`, return a childless root with `is_split` set; all its pages must then be learned through
    `index_terms_by_path`.
    """
    terms = other.walk()
    for term in terms:
        term.blocks = []
    within_limit = len(terms) <= MAX_TERMS and not (
        other.is_split or wrapper and wrapper.is_split
    )
    if within_limit and wrapper is not None:
        _merge_term(wrapper, other, is_same_page=False)
        within_limit = len(wrapper.walk()) <= MAX_TERMS
    return (
        (wrapper or other)
        if within_limit
        else Term(other.tag, other.label, [], is_split=True)
    )


def index_terms_by_path(expression: Term) -> dict[str, Term]:
    """Index all terms by a hash of their label path, numbering siblings with the same label in order."""
    keyed_terms = [(expression.label, expression)]
    for path_key, term in keyed_terms:
        label_counts = Counter()
        for child in term.children:
            label_counts[child.label] += 1
            path = f"{path_key} {label_counts[child.label]} {child.label}"
            keyed_terms.append(
                (hashlib.blake2b(path.encode(), digest_size=16).hexdigest(), child)
            )
    return dict(keyed_terms)


def bind_blocks_to_terms(
    expression: Term, wrapper: Term | dict[str, Term] | None
) -> dict[Block, Term]:
    """Map each block of a page expression to the matching wrapper term, falling back to the page's own term.

    A split wrapper is passed as a dict of terms indexed by path.
    """
    if isinstance(wrapper, dict):
        terms_by_path = index_terms_by_path(expression)
        return {
            block: wrapper.get(path_key, term)
            for path_key, term in terms_by_path.items()
            for block in term.blocks
        }
    term_by_block, stack = {}, [(wrapper, expression)]
    while stack:
        wrapper_term, term = stack.pop()
        term_by_block.update(dict.fromkeys(term.blocks, wrapper_term or term))
        stack.extend(
            pair
            for pair in _align_terms(
                wrapper_term.children if wrapper_term else [], term.children
            )
            if pair[1]
        )
    return term_by_block


def dump_wrapper(wrapper: Term) -> bytes:
    """Serialise a wrapper for storage and joining to pages, as a compressed flat JSON list of terms with child counts."""
    rows = [
        list({**vars(term), "children": len(term.children)}.values())
        for term in wrapper.walk()
    ]
    return zlib.compress(json.dumps(rows).encode())


def load_wrapper(dumped: bytes) -> Term:
    """Deserialise a wrapper produced by `dump_wrapper`."""
    terms = [Term(*row) for row in json.loads(zlib.decompress(dumped))]
    descendants = iter(terms[1:])
    for term in terms:
        term.children = list(islice(descendants, term.children))
    return terms[0]


def _collapse_tandem_repeat(terms: list[Term]) -> None:
    """If the trailing terms repeat those immediately before them, collapse both copies into one repeated group."""
    for period in range(1, min(_MAX_REPEAT_PERIOD, len(terms) // 2) + 1):
        pairs = list(zip(terms[-2 * period : -period], terms[-period:]))
        if all(first.label == second.label for first, second in pairs):
            for index, (first, second) in enumerate(pairs):
                _merge_term(first, second, is_same_page=True)
                first.is_joined |= index > 0
                first.is_repeated |= period == 1
            del terms[-period:]
            return


def _merge_term(target: Term, source: Term, is_same_page: bool) -> None:
    """Merge `source` into a `target` with the same label, resolving mismatches between their children."""
    stack = [(target, source)]
    while stack:
        stack.extend(reversed(_merge_term_level(*stack.pop(), is_same_page)))


def _merge_term_level(
    target: Term, source: Term, is_same_page: bool
) -> list[tuple[Term, Term]]:
    """Merge two terms and their child lists, and return the child pairs that still need merging."""
    target.chars += source.chars
    target.link_chars += source.link_chars
    target.occurrences += source.occurrences
    target.is_optional |= source.is_optional
    target.is_repeated |= source.is_repeated
    target.blocks += source.blocks
    if not is_same_page:
        target.pages += source.pages
        target.digest = target.digest if target.digest == source.digest else None
        articles = () if target.digest is None else {*target.articles, *source.articles}
        target.articles = sorted(articles)[:_MIN_ARTICLES_FOR_CONSTANT]
    if target.tag == TEXT:
        return []

    pairs = []
    merged = []
    seen = set()
    after_last_source = 0
    for target_child, source_child in list(
        _align_terms(target.children, source.children)
    ):
        if target_child and source_child:
            pairs.append((target_child, source_child))
        else:
            (target_child or source_child).is_optional = True
        if target_child is None or target_child not in seen:
            merged.append(target_child or source_child)
            seen.add(target_child)
        if source_child:
            for term in merged[after_last_source:] if source_child.is_joined else ():
                term.is_joined = True
            after_last_source = len(merged)
    if len(merged) > len(target.children):
        for earlier, later in reversed(list(zip(merged, merged[1:]))):
            earlier.is_joined |= (
                later.is_joined and earlier not in seen and earlier is not merged[0]
            )
    target.children = merged
    return pairs


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences, yielding pairs in order with None for an unmatched side.

    An unmatched right term directly after a repeated group on the left counts as another repetition of that group
    if its label matches a member.
    """
    left_labels = [term.label for term in left]
    right_labels = [term.label for term in right]
    if left_labels == right_labels:
        yield from zip(left, right)
        return
    repeat_groups = {}
    for group in _group_terms(left):
        repeat_groups.update(
            dict.fromkeys(
                group,
                {
                    term.label: term
                    for term in group
                    if len(group) > 1 or term.is_repeated
                },
            )
        )
    matcher = SequenceMatcher(None, left_labels, right_labels, autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        if opcode == "equal":
            yield from zip(left[left_start:left_end], right[right_start:right_end])
            continue
        active_group = repeat_groups[left[left_start - 1]] if left_start else {}
        for term in right[right_start:right_end]:
            active_group = active_group if term.label in active_group else {}
            yield active_group.get(term.label), term
        yield from ((term, None) for term in left[left_start:left_end])


def _group_terms(terms: list[Term]) -> list[list[Term]]:
    groups = []
    for term in terms:
        if not (groups and term.is_joined):
            groups.append([])
        groups[-1].append(term)
    return groups


def _apply_quantifier(expression: str, term: Term, is_optional: bool) -> str:
    quantifier = (
        ("*" if is_optional else "+") if term.is_repeated else "?" * is_optional
    )
    return f"({expression}){quantifier}" if quantifier else expression
