"""Extract the main text of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors
with a weight that decays per level. An element's score is discounted by its link density. The
highest-scoring element is the article container, and similar siblings are included with it.

An element is removed before scoring only if its tag, role, class or id clearly marks it as
boilerplate. An ambiguous class or id, such as ``side-effects``, only lowers its score.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse_page
from scorebook.llm.texts import make_text_udf

# Tags, ARIA roles and class/id words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer discussion foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

# Boilerplate words that can also name a topic, and layout words that carry no topic information.
AMBIGUOUS_WORDS = frozenset(
    "advertising discussion foot related share sharing side social".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons col column container icons inner item "
    "items left links list page panel posts right section site stories this tools top user wrap "
    "wrapper".split()
)

# Class/id words that indicate article content.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Score multiplier for paragraphs inside a block whose class or id contains a boilerplate word.
SUSPECT_WEIGHT = 0.1

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "figcaption",
    "caption",
    "address",
}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "ul"}
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_LEAD_WORDS = frozenset(
    "abstract dek intro lead lede standfirst subtitle summary".split()
)
_MODIFIER_CLASS = re.compile(
    r"(?:^|\s)(?:has|with|without|no|tag|category)[-_]\S*|[-_]with[-_]\S*"
)
_COMMENT_HEADING_WORDS = "comments|kommentare|commentaires|comentarios"
_BOILERPLATE_HEADING = re.compile(
    rf"(?P<bare>{_COMMENT_HEADING_WORDS})|(?:\d+ |readers?'? |user )?(?:{_COMMENT_HEADING_WORDS})(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|(?P<links>related (?:articles|posts|stories):?)",
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(r"[.!?…。][\"'”’»)]?\s*\Z")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def with_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as ``output_col``, replacing any existing column of that name.

    Character references are decoded, and whitespace, including between blocks, is collapsed to a
    single space. Null or empty markup and boilerplate-only pages produce an empty string. Markup
    is parsed in full regardless of length or depth, and each row is processed independently.
    """

    def extract_batch(markups: pa.Array) -> pa.Array:
        return pa.array(map(main_text, markups.to_pylist()), pa.string())

    return pages.withColumn(
        output_col, make_text_udf(extract_batch, "string")(html_col)
    )


def main_text(markup: str) -> str:
    """Extract the main text of a single page."""
    root = parse_page(markup)
    scores = _ElementScores(root, wrappers=_remove_boilerplate(root))
    content_elements = _expand_to_siblings(_select_container(scores), scores)
    return " ".join(_text(content_elements, scores).split())


class _ElementScores:
    """Text length, link statistics and content score for every element in a tree."""

    def __init__(self, root: Element, wrappers: set[Element]):
        self.elements = root.subtree()
        self.chars, self.link_chars, self.links, self.tables, self.points = (
            dict.fromkeys(self.elements, 0) for _ in range(5)
        )
        self.doubted = set()
        for element in self.elements:
            is_suspect = element.tag in BLOCK_TAGS and not _get_name_words(
                element
            ).isdisjoint(BOILERPLATE_WORDS)
            if (
                is_suspect and element not in wrappers
            ) or element.parent in self.doubted:
                self.doubted.add(element)
        text_by_block: dict[Element, list[str]] = {}
        for element in reversed(self.elements):
            text_nodes = [
                " ".join(child.split())
                for child in element.children
                if type(child) is str
            ]
            if text_nodes:
                text_by_block.setdefault(element.block, []).extend(text_nodes)
                self.chars[element] += sum(map(len, text_nodes))
            if element.tag == "a" and "href" in element.attributes:
                self.link_chars[element], self.links[element] = self.chars[element], 1
            if element.tag == "table" and self.link_density(element) < 1:
                self.tables[element] += 1
            if element.parent:
                for totals in (self.chars, self.link_chars, self.links, self.tables):
                    totals[element.parent] += totals[element]
        for block, parts in text_by_block.items():
            self._pass_up(block, "".join(parts))

    def _pass_up(self, block: Element, text: str) -> None:
        comma_count = text.count(",") + text.count("，")
        points = min(len(text) / 25, 1) + len(text) / 100 + comma_count
        points *= (1 - self.link_density(block)) * (
            SUSPECT_WEIGHT if block in self.doubted else 1
        )
        ancestor = block.parent if block.tag in _PARAGRAPH_TAGS else block
        for weight in ANCESTOR_WEIGHTS:
            self.points[ancestor] += weight * points
            if not (ancestor := ancestor.parent):
                break

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        if not self.points[element]:
            return 0
        weight = (
            4
            if _is_article(element)
            else 2 if _get_name_words(element) & ARTICLE_WORDS else 1
        )
        return weight * self.points[element] * (1 - self.link_density(element))

    def is_menu(self, element: Element) -> bool:
        """Return whether a block is mostly links. A table with any non-link text counts as data."""
        if element.tag in _PARAGRAPH_TAGS or not self.links[element]:
            return False
        density = self.link_density(element)
        if element.tag == "table":
            return self.links[element] > 1 and density == 1
        if element.tag in _TABLE_TAGS:
            return element.tag == "td" and self.links[element] > 3 and density > 0.7
        if element in self.doubted and _get_name_words(element) & BOILERPLATE_WORDS:
            return density > 0.4
        return self.links[element] > 1 and density > 0.7 and not self.tables[element]


def _is_article(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _tokenize_class_and_id(element: Element) -> Iterator[tuple[str, set[str]]]:
    """Yield an ``(attribute, words)`` pair for each class name and for the id."""
    for attribute in ("class", "id"):
        for name in _MODIFIER_CLASS.sub(
            " ", element.attributes.get(attribute) or ""
        ).split():
            yield attribute, {word.lower() for word in _NAME_WORD.findall(name)}


def _get_name_words(element: Element) -> set[str]:
    return (
        {word for _, words in _tokenize_class_and_id(element) for word in words}
        if element.attributes
        else set()
    )


def _is_boilerplate(element: Element) -> bool:
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    if not element.attributes or element.block.tag == "pre":
        return False
    return any(
        words & BOILERPLATE_WORDS and not _may_be_topic_name(element, attribute, words)
        for attribute, words in _tokenize_class_and_id(element)
    )


def _may_be_topic_name(element: Element, attribute: str, words: set[str]) -> bool:
    """Return whether a class or id containing a boilerplate word may just describe the topic."""
    is_ambiguous = words & BOILERPLATE_WORDS <= AMBIGUOUS_WORDS
    has_topic_words = bool(words - BOILERPLATE_WORDS - LAYOUT_WORDS - ARTICLE_WORDS)
    first_child = next(_skip_blank_nodes(element.children), None)
    title = (
        first_child.text().lower()
        if type(first_child) is Element and first_child.tag in HEADING_TAGS
        else ""
    )
    is_section = element.tag == "section" or words <= set(_NAME_WORD.findall(title))
    is_prose = is_section or element.tag == "p" or element.tag not in BLOCK_TAGS
    if attribute == "id" and (
        element.block.tag in HEADING_TAGS or (is_prose and has_topic_words)
    ):
        return True
    return is_ambiguous and (has_topic_words or is_prose or element.tag in _TABLE_TAGS)


def _skip_blank_nodes(nodes: Iterable[Element | str]) -> Iterator[Element | str]:
    return (node for node in nodes if type(node) is not str or node.strip())


def _remove_boilerplate(root: Element) -> set[Element]:
    """Clear boilerplate elements in place, except page wrappers, and return those wrappers."""
    elements = root.subtree()
    headings = [element for element in elements if element.tag in HEADING_TAGS]
    article_elements = set()
    for element in elements:
        if _is_article(element) or element.parent in article_elements:
            article_elements.add(element)

    wrappers, titles_and_leads = _find_page_wrappers(elements, article_elements), None
    for element in list(filter(_is_boilerplate, elements)):
        name_words = _get_name_words(element)
        is_header = element.tag == "header" or "header" in name_words
        has_article_word = (
            name_words | _get_name_words(element.parent)
        ) & ARTICLE_WORDS
        if is_header and (element in article_elements or has_article_word):
            if element.tag not in _PARAGRAPH_TAGS and not _is_article(element):
                titles_and_leads = titles_and_leads or _find_titles_and_leads(elements)
                element.children = [
                    child for child in element.children if child in titles_and_leads
                ]
        elif element not in wrappers:
            element.children = []

    heading_matches = {
        heading: _BOILERPLATE_HEADING.fullmatch(heading.text().strip())
        for heading in headings
    }
    for parent in {
        heading.parent for heading, match in heading_matches.items() if match
    }:
        parent.children = list(
            _skip_boilerplate_sections(
                parent, heading_matches, parent in article_elements
            )
        )
    return wrappers


def _find_titles_and_leads(elements: list[Element]) -> set[Element]:
    """Return headings, lead paragraphs (not bylines or dates), and their ancestors."""
    found = {elements[0]}
    for element in reversed(elements):
        text = element.text() if element.tag == "p" else ""
        is_lead = (
            len(text) > 80
            or _SENTENCE_END.search(text)
            or _get_name_words(element) & _LEAD_WORDS
        )
        if element.tag in HEADING_TAGS or is_lead or element in found:
            found.update((element, element.parent))
    return found


def _skip_boilerplate_sections(
    parent: Element, heading_matches: dict[Element, re.Match | None], in_article: bool
) -> Iterator[Element | str]:
    """Yield the children of ``parent``, skipping sections headed as comments or related links.

    A skipped section runs to the end of the parent or to the next heading of the same or a higher
    level. A related-links section also ends where the article's prose resumes. Within an article,
    a bare "Comments" heading followed by prose is kept as a regular section.
    """
    skipped_heading, seen_content = None, False
    for index, child in enumerate(parent.children):
        if skipped_heading:
            prose_resumes = (
                heading_matches[skipped_heading]["links"]
                and seen_content
                and _is_prose(child)
            )
            skipped_heading = (
                None
                if prose_resumes
                or (child in heading_matches and child.tag <= skipped_heading.tag)
                else skipped_heading
            )
        if not skipped_heading and (match := heading_matches.get(child)):
            next_node = next(
                _skip_blank_nodes(parent.children[index + 1 : index + 3]), ""
            )
            if not (
                match["bare"] and (in_article or seen_content) and _is_prose(next_node)
            ):
                skipped_heading = child
        if not skipped_heading:
            seen_content = seen_content or type(child) is not str or bool(child.strip())
            yield child


def _is_prose(node: Element | str) -> bool:
    """Return whether a node is a sentence, or a paragraph, quote or section with low link density."""
    if type(node) is str:
        return bool(_SENTENCE_END.search(node))
    link_chars = sum(
        len(element.text()) for element in node.subtree() if element.tag == "a"
    )
    is_text_block = node.tag in _PARAGRAPH_TAGS or node.tag in ("blockquote", "section")
    return is_text_block and 4 * link_chars < len(node.text())


def _find_page_wrappers(
    elements: list[Element], article_elements: set[Element]
) -> set[Element]:
    """Return the elements that wrap ``main``, the article's headline, or a headline and most text."""
    main = next((element for element in elements if element.tag == "main"), None)
    wrappers = set(main.lineage() if main else ())
    headlines = [element for element in elements if element.tag == "h1"]
    if headline := next(
        (element for element in headlines if element in article_elements), None
    ):
        return wrappers.union(headline.lineage())
    boilerplate_ancestors = (
        list(filter(_is_boilerplate, headlines[0].lineage())) if headlines else []
    )

    def contains_most_text(ancestor: Element) -> bool:
        has_prose = any(element.tag == "p" for element in ancestor.subtree())
        return has_prose and 2 * len(ancestor.text()) > len(elements[0].text())

    return wrappers.union(
        boilerplate_ancestors[
            bisect_left(boilerplate_ancestors, True, key=contains_most_text) :
        ]
    )


def _select_container(scores: _ElementScores) -> Element:
    """Return the top-scoring element, expanded to its ``article`` or past wrappers adding no text."""
    best = max(scores.elements, key=scores.score)
    best = next(
        (element for element in best.lineage() if element.tag == "article"), best
    )
    while best.parent and best.tag != "article":
        if (
            best.tag not in _PROSE_TAGS
            and scores.chars[best.parent] > scores.chars[best]
        ):
            break
        best = best.parent
    return best


def _expand_to_siblings(container: Element, scores: _ElementScores) -> list[Element]:
    """Return the container and the siblings that belong to the same article, in document order."""
    if not container.parent:
        return [container]
    subtree = container.subtree()
    score_threshold = 0.3 * max(map(scores.score, subtree))
    has_headline = any(element.tag == "h1" for element in subtree)
    # Trust the markup: an article element with its own headline is self-contained.
    if container.tag == "article" and has_headline:
        return [container]

    def is_continuation(sibling: Element) -> bool:
        if scores.link_density(sibling) > 0.25 and sibling.tag not in HEADING_TAGS:
            return False
        css_class = sibling.attributes.get("class")
        same_tag_and_class = (sibling.tag, css_class) == (
            container.tag,
            container.attributes.get("class"),
        )
        if same_tag_and_class and (css_class or sibling.tag == "section"):
            return True
        if sibling.tag in _PROSE_TAGS:
            is_nested = (
                container.parent.parent is not None or sibling.tag in HEADING_TAGS
            )
            return scores.chars[sibling] > 80 or (is_nested and not has_headline)
        if has_headline:
            return False
        is_title = any(element.tag == "h1" for element in sibling.subtree())
        # Blocks under a shared headline are article sections, so offset the class/id penalty.
        weight = SUSPECT_WEIGHT if under_headline and sibling in scores.doubted else 1
        return is_title or scores.score(sibling) >= weight * max(score_threshold, 5)

    siblings = [child for child in container.parent.children if type(child) is not str]
    under_headline = any(sibling.tag == "h1" for sibling in siblings)
    return [
        sibling
        for sibling in siblings
        if sibling is container or is_continuation(sibling)
    ]


def _text(elements: list[Element], scores: _ElementScores) -> str:
    parts, stack = [], elements[::-1]
    while stack:
        node = stack.pop()
        if type(node) is str:
            parts.append(node)
        elif node.tag not in BLOCK_TAGS:
            stack += reversed(node.children)
        else:
            stack += (
                [" "] if scores.is_menu(node) else [" ", *reversed(node.children), " "]
            )
    return "".join(parts)
