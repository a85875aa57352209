"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An element's density is its characters
per tag, penalized by its link ratio. The element with the highest sum of child densities is the article root, and the
minimum density on the path from it to the body is the threshold for including additional blocks.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.dom import BLOCK_TAGS, HEADING_TAGS, PROSE_TAGS, Element, Text, parse
from playlake.llm.frames import prepare_workers, to_valid_utf8


@dataclass(slots=True)
class _Counts:
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0

    def add(self, other: "_Counts") -> None:
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.tags += other.tags
        self.links += other.links

    def density(self, page_link_ratio: float) -> float:
        if not self.chars:
            return 0.0
        tags = self.tags + 1
        non_link_chars = max(self.chars - self.link_chars, 1)
        # Adding 1 keeps the logarithm base above 1 on pages without links.
        base = math.log(
            self.chars / non_link_chars * self.link_chars
            + page_link_ratio * self.chars
            + math.e
            + 1
        )
        return (
            self.chars
            / tags
            * math.log(
                self.chars / max(self.link_chars, 0.5) * tags / max(self.links, 1), base
            )
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article from `html`, excluding menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    The text is empty if the HTML is null, empty or has no article. Malformed markup is parsed leniently, as in a
    browser, and density ties go to the first block. All rows and columns are preserved; an existing `text` is replaced.
    """
    prepare_workers(pages.sparkSession)
    return pages.withColumn("text", _extract_text_column(to_valid_utf8("html")))


def _extract_text_column(html: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py()) for page in pages], pa.string()
        )

    return extract(html)


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, text_nodes = parse(html)
    boilerplate = _find_boilerplate(elements, text_nodes)
    blocks = [element for element in elements if element.block is element]
    counts, density, density_sum = _compute_text_density(
        elements, text_nodes, boilerplate
    )
    article_elements = _find_article_elements(
        [block for block in blocks if block not in boilerplate], density, density_sum
    )

    content_blocks = set()
    for block in blocks:
        is_link_list = (
            counts[block].links > 1
            and counts[block].link_chars > 0.8 * counts[block].chars
        )
        if block in article_elements or (
            block.parent
            and block.parent.block in content_blocks
            and (block.tag == "p" or not is_link_list)
        ):
            content_blocks.add(block)
    content_nodes = (
        node
        for node in text_nodes
        if node.parent.block in content_blocks and node.parent not in boilerplate
    )
    lines = (
        "".join(node.value for node in line)
        for _, line in groupby(content_nodes, lambda node: node.line)
    )
    return " ".join(" ".join(lines).split())


def _find_boilerplate(elements: list[Element], text_nodes: list[Text]) -> set[Element]:
    """Return flagged boilerplate and its descendants, except wrappers containing the article and most of the text."""
    non_link_chars = Counter()
    article_ancestors = set()
    for node in text_nodes:
        non_link_chars[node.parent] += (
            0 if node.parent.in_link else len(node.value.strip())
        )
    for element in reversed(elements[1:]):
        non_link_chars[element.parent] += non_link_chars[element]
        if (
            element in article_ancestors
            or element.story is element
            or element.tag == "h1"
        ):
            article_ancestors.add(element.parent)

    boilerplate = set()
    for element in elements:
        is_wrapper_candidate = (
            element in article_ancestors
            and element.tag in ("div", "form", "section")
            and not element.is_comment
        )
        is_wrapper = (
            is_wrapper_candidate
            and 2 * non_link_chars[element] > non_link_chars[elements[0]]
        )
        if element.parent in boilerplate or (element.is_furniture and not is_wrapper):
            boilerplate.add(element)
    return boilerplate


def _compute_text_density(
    elements: list[Element], text_nodes: list[Text], boilerplate: set[Element]
) -> tuple[dict[Element, _Counts], dict[Element, float], dict[Element, float]]:
    """Compute the counts, density and sum of child densities for each element.

    Boilerplate contributes only its tags and links, and emphasis tags are not counted. A block's direct text,
    including its inline elements, is treated as one of its children.
    """
    counts = defaultdict(_Counts)
    inline_counts = defaultdict(_Counts)
    for node in text_nodes:
        if node.parent.in_link or node.parent not in boilerplate:
            chars = len(node.value.strip())
            node_counts = _Counts(chars, chars * node.parent.in_link)
            counts[node.parent].add(node_counts)
            inline_counts[node.parent.block].add(node_counts)
    for element in reversed(elements[1:]):
        counts[element.parent].add(counts[element])
        if element.tag in BLOCK_TAGS or element.tag == "br":
            counts[element.parent].tags += 1
        elif element.tag == "a":
            counts[element.parent].add(_Counts(tags=1, links=1))
            inline_counts[element.block].add(_Counts(tags=1, links=1))

    link_ratio = counts[elements[0]].link_chars / max(counts[elements[0]].chars, 1)
    density = {element: counts[element].density(link_ratio) for element in elements}
    density_sum = defaultdict(
        float,
        {
            block: block_counts.density(link_ratio)
            for block, block_counts in inline_counts.items()
        },
    )
    for element in elements:
        if element.tag in BLOCK_TAGS:
            density_sum[element.parent.block] += density[element]
    return counts, density, density_sum


def _find_article_elements(
    blocks: list[Element], density: dict, density_sum: dict
) -> set[Element]:
    """Find the subtree with the highest density sum, plus any article blocks that the layout separates from it."""
    story_blocks = [block for block in blocks if block.story and density_sum[block] > 0]
    article_root = max(
        story_blocks or blocks, key=lambda block: (density_sum[block], block.depth)
    )
    if density_sum[article_root] <= 0:
        return set()

    headlines = [block for block in blocks if block.tag == "h1" and density[block] > 0]
    headlines = headlines if len(headlines) == 1 else []
    for headline_parent in (headline.parent.block for headline in headlines):
        # A long notice can outscore a short article, so use the page's only headline to locate the article.
        if (
            headline_parent not in _path_to_body(article_root)
            and 2 * density_sum[headline_parent] >= density_sum[article_root]
        ):
            article_root = headline_parent
    # A single long quotation, list or section can outscore its enclosing article.
    if article_root.story and article_root.story.tag == "article":
        article_root = article_root.story
    while article_root.tag in PROSE_TAGS:
        article_root = article_root.parent.block

    path = _path_to_body(article_root)
    threshold = min(density[block] for block in path)
    dense_blocks = {path[-1]}
    paragraph_counts = Counter()
    for block in blocks[1:]:
        paragraph_counts[block.parent.block] += block.tag == "p"
        if block.parent.block in dense_blocks and density[block] >= threshold:
            dense_blocks.add(block)

    # Notices and comments are dense too, so extra blocks must match the article root's structure or be sibling prose.
    container = path[1] if len(path) > 2 and article_root.tag != "article" else None

    def is_article_continuation(block: Element) -> bool:
        if block.tag in PROSE_TAGS:
            return block.parent.block is container and (
                block in dense_blocks or block.tag in HEADING_TAGS
            )
        matches_root = (block.tag, block.style_class, block.depth) == (
            article_root.tag,
            article_root.style_class,
            article_root.depth,
        )
        is_distinctive = (
            bool(block.style_class)
            or block.tag == "section"
            or paragraph_counts[block] > 1
        )
        return (
            block in dense_blocks
            and matches_root
            and is_distinctive
            and block.story is article_root.story
        )

    return {article_root, *headlines, *filter(is_article_continuation, blocks[1:])}


def _path_to_body(block: Element) -> list[Element]:
    path = [block]
    while path[-1].parent:
        path.append(path[-1].parent.block)
    return path
