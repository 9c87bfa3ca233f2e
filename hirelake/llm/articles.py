"""Extract article text by matching a page to its host's wrapper and selecting the content slots.

Slots are classified using host-level statistics: article text is long and differs on every page,
while template text repeats and menus consist of links. This finds even a one-line article next to
long comments. Tags and class names that indicate boilerplate are also used as signals.
"""

import re
from dataclasses import dataclass

from hirelake.llm.html_tokens import FLOW_TAGS, HEADING_TAGS, Node
from hirelake.llm.wrappers import Term, build_page_wrapper

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role that indicate boilerplate, except in forms like "has-sidebar".
_BOILERPLATE_KEYWORDS = (
    r"""ad advert\w* alert banner breadcrumb byline comment\w* complementary consent
    contentinfo cookie\w* copyright discussion disqus foot footer gdpr header hidden login masthead
    menu\w* modal nav navbar navigation newsletter notice pager pagination popup promo\w* related
    replies reply share sharing side sidebar signup social sponsor\w* subscribe toolbar topbar
    widget""".split()
)
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    rf"(?:{'|'.join(_BOILERPLATE_KEYWORDS)})s?(?![a-z0-9])"
)
_CONTENT_LABEL_PATTERN = re.compile(
    r"(?<![a-z])(?:article\w*|content|entry|main|post|story)(?![a-z])"
)

# Real content can repeat inside these tags, e.g. a table column of "yes" values.
_DATA_TAGS = frozenset({"table", "tr", "td", "th", "li", "dd", "dt", "pre"})

# Minimum occurrence count and share of pages before low variety marks a slot as template text.
_MIN_OCCURRENCES = 3
_MIN_PAGE_SHARE = 0.1

# Container score multiplier, applied per signal, such as content markup or following the headline.
_SCORE_BONUS = 3


@dataclass(slots=True, eq=False)
class _TextBlock:
    """A text node with its wrapper `slot` and its ancestor elements, starting at the root."""

    node: Node
    slot: Term
    path: tuple[Node, ...]

    @property
    def is_link(self) -> bool:
        return 2 * self.slot.linked > self.slot.chars

    @property
    def usual_length(self) -> float:
        return (self.slot.chars - self.slot.linked) / self.slot.seen

    @property
    def worth(self) -> float:
        """Content score: the smoothed non-link character count, weighted by the slot's variety."""
        non_link_length = len(self.node.text) - self.node.linked
        return (0.9 * self.usual_length + 0.1 * non_link_length) * self.slot.variety

    @property
    def box(self) -> tuple[Node, ...]:
        """The path to the innermost container that has other children or is marked as content."""
        path = self.path
        while len(path) > 1 and (
            path[-1].tag in FLOW_TAGS or len(path[-1].children) == 1
        ):
            if path[-1].tag not in FLOW_TAGS and _is_content(path[-1]):
                break
            path = path[:-1]
        return path


def extract_article_blocks(page: Node, wrapper: Term | None) -> list[str]:
    """Return article blocks in document order, using the page's own wrapper for missing terms."""
    wrapper, blocks = wrapper or build_page_wrapper(page), []
    _match_wrapper((page,), wrapper, {}, blocks)
    blocks = _remove_boilerplate(blocks)
    content_blocks = _select_main_content(blocks)
    if not content_blocks:
        return []
    main = max(content_blocks, key=lambda block: block.worth)
    min_count = max(_MIN_OCCURRENCES, _MIN_PAGE_SHARE * wrapper.seen)
    return [
        block.node.text
        for block in _select_article_range(
            _remove_template_text(blocks, main, min_count), main
        )
    ]


def _match_wrapper(
    path: tuple[Node, ...],
    term: Term,
    cache: dict[Node, dict[str, Term]],
    blocks: list[_TextBlock],
) -> None:
    child_terms = term.children()
    for child in path[-1].children:
        matched_term = (
            child_terms.get(child.token) or _get_page_terms(path, cache)[child.token]
        )
        if child.tag:
            _match_wrapper((*path, child), matched_term, cache, blocks)
        else:
            blocks.append(_TextBlock(child, matched_term, path))


def _get_page_terms(
    path: tuple[Node, ...], cache: dict[Node, dict[str, Term]]
) -> dict[str, Term]:
    """Return an element's child terms in the page's own wrapper, which is built lazily and cached.

    The wrapper covers the whole page, so repeated containers share slots regardless of the depth
    at which a term is missing.
    """
    node = path[-1]
    if node not in cache:
        term = (
            _get_page_terms(path[:-1], cache)[node.token]
            if path[1:]
            else build_page_wrapper(node)
        )
        cache[node] = term.children()
    return cache[node]


def _is_content(element: Node) -> bool:
    return element.tag in ("article", "main") or bool(
        _CONTENT_LABEL_PATTERN.search(element.labels)
    )


def _remove_boilerplate(blocks: list[_TextBlock]) -> list[_TextBlock]:
    """Drop blocks marked as boilerplate, except the article's headings and enclosing containers."""
    blocks_by_element: dict[Node, list[_TextBlock]] = {}
    for block in blocks:
        for element in block.path:
            if element.labels or element.tag in BOILERPLATE_TAGS:
                blocks_by_element.setdefault(element, []).append(block)

    dropped = set()
    total_score = sum(block.worth for block in blocks)
    for element, descendants in blocks_by_element.items():
        if (
            element.tag not in BOILERPLATE_TAGS
            and not _BOILERPLATE_LABEL_PATTERN.search(element.labels)
        ):
            continue
        depth = descendants[0].path.index(element)
        if "header" in element.name and any(
            map(_is_content, descendants[0].path[: depth + 1])
        ):
            descendants = [
                block for block in descendants if block.path[-1].tag not in HEADING_TAGS
            ]
        elif element.tag in ("div", "form", "section", "article", "main"):
            subtree_tags = {
                node.tag for block in descendants for node in block.path[depth:]
            }
            if (
                subtree_tags & {"h1", "main"}
                and 2 * sum(block.worth for block in descendants) > total_score
            ):
                continue
        dropped.update(descendants)
    return [block for block in blocks if block not in dropped]


def _select_main_content(blocks: list[_TextBlock]) -> list[_TextBlock]:
    """Return the non-link blocks of the highest-scoring container."""
    containers: dict[tuple[Node, ...], list[_TextBlock]] = {}
    after_headline, follows_headline = set(), False
    for block in blocks:
        if not block.is_link:
            container = block.box
            containers.setdefault(container, []).append(block)
            if follows_headline:
                after_headline.add(container)
            follows_headline = (
                block.path[-1].tag == "h1" or follows_headline and block.worth < 40
            )

    def score_container(container: tuple[Node, ...]) -> float:
        signal_count = any(map(_is_content, container)) + (container in after_headline)
        signal_count += any(element.tag == "article" for element in container)
        return (
            sum(block.worth for block in containers[container])
            * _SCORE_BONUS**signal_count
        )

    return containers[max(containers, key=score_container)] if containers else []


def _remove_template_text(
    blocks: list[_TextBlock], main: _TextBlock, min_count: float
) -> list[_TextBlock]:
    """Drop links, blocks that vary far less than `main`, and containers with a template heading."""
    content_blocks = []
    template_containers = set()
    seen_containers = set()
    for block in blocks:
        slot, tag = block.slot, block.path[-1].tag
        branch = [element for element in block.path if element not in main.path]
        is_template = slot.seen >= min_count and slot.variety < 0.4 * main.slot.variety
        if all(map(_is_flow_element, branch)):
            is_template &= len(slot.values) == 1 and not any(
                e.tag in _DATA_TAGS for e in branch
            )
        if (
            is_template
            and tag in HEADING_TAGS
            and seen_containers.isdisjoint(branch[:1])
        ):
            template_containers.update(branch[:1])
        seen_containers.update(branch[:1])
        is_menu = block.is_link and tag not in HEADING_TAGS
        # A short, recurring block in its own div among paragraphs is likely an ad or a byline.
        is_aside = (
            (tag, main.path[-1].tag) == ("div", "p")
            and branch
            and slot.seen >= min_count
        )
        is_aside = is_aside and 2 * block.usual_length < main.usual_length
        if slot is main.slot or not (
            is_template
            or is_menu
            or is_aside
            or template_containers.intersection(branch)
        ):
            content_blocks.append(block)
    return content_blocks


def _is_flow_element(element: Node) -> bool:
    """Return whether an element structures body text rather than starting a separate container."""
    return (
        element.tag in FLOW_TAGS
        or element.tag in _DATA_TAGS
        or element.name == "section"
    )


def _select_article_range(
    blocks: list[_TextBlock], main: _TextBlock
) -> list[_TextBlock]:
    """Return blocks from the headline to the last body text in `main`'s container or its repeats."""
    container = main.box
    article = next(
        (element for element in reversed(container) if element.tag == "article"), None
    )
    content_roots = {
        article,
        *(
            block.path[len(container) - 1]
            for block in blocks
            if block.slot is main.slot
        ),
    }

    def is_body_text(block: _TextBlock) -> bool:
        container_depth = 0
        for element in reversed(block.path):
            if element in content_roots:
                return container_depth <= (
                    article is not None and block.path[-1].tag in FLOW_TAGS
                )
            container_depth += not _is_flow_element(element)
        return False

    body_indices = [
        i
        for i, block in enumerate(blocks)
        if block.slot is main.slot or is_body_text(block)
    ]
    body = blocks[body_indices[0] : body_indices[-1] + 1]
    if any(block.path[-1].tag == "h1" for block in body):
        return body
    return _find_headline_and_lead(blocks[: body_indices[0]], container) + body


def _find_headline_and_lead(
    preceding: list[_TextBlock], container: tuple[Node, ...]
) -> list[_TextBlock]:
    """Return the headline preceding a container and any lead paragraphs between them."""
    tags = [block.path[-1].tag for block in preceding]
    if "h1" not in tags:
        return preceding[-1:] if HEADING_TAGS.intersection(tags[-1:]) else []
    headline, *candidates = preceding[len(tags) - 1 - tags[::-1].index("h1") :]
    ancestors = {*headline.path, *container}
    lead_blocks = (block for block in candidates if block.path[-1].tag in FLOW_TAGS)
    return [
        headline,
        *(
            b
            for b in lead_blocks
            if all(e in ancestors or _is_flow_element(e) for e in b.path)
        ),
    ]
