"""Wrapper induction: infer union-free regular expressions over tags and text by aligning pages.

Each page starts as its own wrapper. Aligning two wrappers generalizes each mismatch: differing text
becomes a slot, a term missing from one side becomes optional, and a span of recurring tokens
becomes a repeated group. The result is also a wrapper, so partial results can be merged the same
way. Tokens are unique within each level, so a page can be matched without backtracking.

See Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web
Sites" (2001).
"""

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import digits

from hirelake.llm.html_tokens import Node

MAX_TERMS = 2000

_MAX_HASHES = 16

# Ignore counters so that text such as "3 comments" or "Replies (3)" is treated as template text.
_COUNTER_PATTERN = re.compile(r"\(\d+\)")


@dataclass(slots=True, eq=False)
class Term:
    """An element with its `content`, or a text node. `seen` counts occurrences across pages.

    Text nodes also track total characters (`chars`), link characters (`linked`) and the smallest
    hashes of their observed values (`values`).
    """

    token: str
    seen: int = 1
    chars: int = 0
    linked: int = 0
    values: list[int] = field(default_factory=list)
    optional: bool = False
    content: list["Group"] = field(default_factory=list)

    @property
    def variety(self) -> float:
        """The estimated ratio of distinct values to occurrences for a text node."""
        distinct_count = len(self.values)
        if distinct_count == _MAX_HASHES:
            distinct_count = max(
                distinct_count, (distinct_count - 1) * 2**32 / self.values[-1]
            )
        return min(distinct_count / self.seen, 1.0)

    def children(self) -> dict[str, "Term"]:
        return {term.token: term for group in self.content for term in group.terms}

    def walk(self) -> Iterator["Term"]:
        queue = [self]
        for term in queue:
            yield term
            queue += term.children().values()


@dataclass(slots=True, eq=False)
class Group:
    """A sequence of terms that can be optional or repeated as a unit."""

    terms: list[Term]
    optional: bool = False
    repeated: bool = False


def build_page_wrapper(node: Node) -> Term:
    """Build the wrapper for a single page or subtree."""
    if node.tag:
        return Term(
            node.token,
            content=_collapse_repeats(
                [Group([build_page_wrapper(n)]) for n in node.children]
            ),
        )
    text_hash = zlib.crc32(
        _COUNTER_PATTERN.sub("", node.text.lstrip(digits) or node.text).encode()
    )
    return Term(node.token, 1, len(node.text), node.linked, [text_hash])


def align(wrapper: Term, other: Term) -> Term:
    """Generalize `wrapper` in place so that it also matches everything `other` matches."""
    wrapper.seen += other.seen
    wrapper.optional |= other.optional
    if other.values:
        wrapper.chars += other.chars
        wrapper.linked += other.linked
        wrapper.values = sorted({*wrapper.values, *other.values})[:_MAX_HASHES]
        return wrapper

    other_groups, cursor, merged = (
        _regroup_to_match(other.content, wrapper.content),
        0,
        [],
    )
    indices = {
        term.token: i for i, group in enumerate(other_groups) for term in group.terms
    }
    for group in _regroup_to_match(wrapper.content, other_groups):
        matches = [
            indices[t.token] for t in group.terms if indices.get(t.token, -1) >= cursor
        ]
        if matches:
            merged += map(_make_optional, other_groups[cursor : min(matches)])
            merged.append(_merge_groups(group, other_groups[min(matches)]))
            cursor = min(matches) + 1
        else:
            merged.append(_make_optional(group))
    wrapper.content = _collapse_repeats(
        [*merged, *map(_make_optional, other_groups[cursor:])]
    )
    return wrapper


def _regroup_to_match(groups: list[Group], others: list[Group]) -> list[Group]:
    """Combine consecutive unquantified terms that match one repetition of a group in `others`."""
    for size, tokens in (
        (len(g.terms), [t.token for t in g.terms]) for g in others if g.terms[1:]
    ):
        plain_tokens = [
            not (g.optional or g.repeated or g.terms[1:]) and g.terms[0].token
            for g in groups
        ]
        start = plain_tokens.index(tokens[0]) if tokens[0] in plain_tokens else 0
        if plain_tokens[start : start + size] == tokens:
            repetition = Group(
                [group.terms[0] for group in groups[start : start + size]]
            )
            groups = [*groups[:start], repetition, *groups[start + size :]]
    return groups


def _make_optional(group: Group) -> Group:
    group.optional = True
    return group


def _merge_groups(group: Group, other: Group) -> Group:
    """Merge two groups into one that matches either. If their terms differ, allow any order."""
    terms = {term.token: term for term in group.terms}
    terms_differ = list(terms) != [term.token for term in other.terms]
    for term in other.terms:
        terms[term.token] = (
            align(terms[term.token], term) if term.token in terms else term
        )
    for term in terms.values():
        term.optional |= terms_differ
    repeated = group.repeated or other.repeated or terms_differ
    return Group(list(terms.values()), group.optional or other.optional, repeated)


def _collapse_repeats(groups: list[Group]) -> list[Group]:
    """Collapse each span from a token's first to its last occurrence into one repeated group."""
    if len(groups) < 2:
        return groups
    last_index = {
        term.token: i for i, group in enumerate(groups) for term in group.terms
    }
    collapsed, start, end = [], 0, 0
    for i, group in enumerate(groups):
        end = max(end, *(last_index[term.token] for term in group.terms))
        if i == end:
            collapsed.append(
                group if i == start else _build_repeated_group(groups[start : end + 1])
            )
            start = end + 1
    return collapsed


def _build_repeated_group(span: list[Group]) -> Group:
    """Split a span into repetitions wherever a token recurs, then merge them into one group."""
    repetitions, seen_tokens = [], set()
    for group in span:
        group_tokens = {term.token for term in group.terms}
        if not repetitions or group_tokens & seen_tokens:
            repetitions.append(Group([], repeated=True))
            seen_tokens = set()
        repetitions[-1].terms += group.terms
        seen_tokens |= group_tokens
    merged = repetitions[0]
    for repetition in repetitions[1:]:
        merged = _merge_groups(merged, repetition)
    if any(group.optional or group.repeated for group in span):
        for term in merged.terms:
            term.optional = True
    return merged


def trim(wrapper: Term, max_terms: int = MAX_TERMS) -> Term:
    """Prune the least frequent terms in place if the wrapper exceeds `max_terms`."""
    terms = list(wrapper.walk())
    if len(terms) > max_terms:
        top_terms = set(sorted(terms, key=lambda term: -term.seen)[: max_terms // 2])
        for term in terms:
            for group in term.content:
                group.terms = [child for child in group.terms if child in top_terms]
            term.content = [group for group in term.content if group.terms]
    return wrapper


def format_wrapper(term: Term) -> str:
    """Format a wrapper as a string, with `#slot` for variable and `#fixed` for constant text."""
    if term.values:
        return "#slot" if len(term.values) > 1 else "#fixed"
    parts = []
    for group in term.content:
        body = "".join(
            f"({format_wrapper(t)})?" if t.optional else format_wrapper(t)
            for t in group.terms
        )
        quantifier = ("", "?", "+", "*")[group.optional + 2 * group.repeated]
        parts.append(f"({body}){quantifier}" if quantifier else body)
    tag = term.token.split()[0]
    return f"<{tag}>{''.join(parts)}</{tag}>"


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON."""

    def field_values(obj: Term | Group) -> list:
        return [getattr(obj, name) for name in obj.__slots__]

    return json.dumps(wrapper, default=field_values, separators=(",", ":"))


def loads(text: str) -> Term:
    """Deserialize a wrapper from the JSON produced by `dumps`."""

    def decode_term(fields: list) -> Term:
        content = [
            Group(list(map(decode_term, terms)), *flags) for terms, *flags in fields[-1]
        ]
        return Term(*fields[:-1], content)

    return decode_term(json.loads(text))
