"""Main-content extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by link density, length and stop-word density.
The second labels each ambiguous block from its nearest classified neighbours. The approach
follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from staycurve.llm.html_blocks import Block, parse_blocks
from staycurve.llm.ragged import byte_lengths, chunk_slices
from staycurve.llm.words import CHUNK_BYTES

# The most common function words of each language.
STOP_WORDS = {
    "en": "a an and are as at be but by for from had has have he her his in is it its not of on "
    "or she that the their they this to was we were which will with you",
    "de": "als am an auch auf aus bei das dem den der des die ein eine einen er es für hat im in "
    "ist mit nach nicht sich sie sind und von war wie wird zu",
    "fr": "à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas "
    "plus pour que qui se son sont sur un une",
    "es": "a al como con de del el en es la las lo los más no o para pero por que se su sus un "
    "una y",
}


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification."""

    max_link_density: float = 0.33
    max_article_link_density: float = 0.8
    """A higher limit inside article or main elements, where links are usually part of the prose."""
    min_length: int = 70
    """Blocks with fewer characters are too short to classify without context."""
    sure_length: int = 200
    """Length at which prose is content regardless of context, capped at half the longest block."""
    min_stop_word_density: float = 0.12
    stop_words: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html`` in page order, one per line.

    The text is empty if ``html`` is null or has no content. Each page is parsed in full and
    independently, so all rows are preserved regardless of their other columns, with no shuffle.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch), CHUNK_BYTES):
                texts = [
                    main_text(html or "", rules) for html in batch[chunk].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return pages.withColumn("text", extract("html"))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract one page's content, restricted to its article or main elements if it has any."""
    blocks = _clear_wrapper_boilerplate(parse_blocks(html))
    max_centrality = max(
        (block.centrality for block in blocks if not block.furniture), default=0
    )
    max_length = max(
        (len(block.text) for block in blocks if not block.furniture), default=0
    )
    rules, lines = (
        replace(rules, sure_length=min(rules.sure_length, max_length // 2)),
        [],
    )
    for centrality, group in groupby(blocks, lambda block: block.centrality):
        if centrality == max_centrality:
            # Drop boilerplate such as ads inside an article so it cannot affect adjacent labels.
            candidates = [
                block for block in group if not (max_centrality and block.furniture)
            ]
            labels = _propagate_labels(
                candidates,
                [_classify_block(block, rules) for block in candidates],
                max_centrality > 0,
            )
            lines += [
                block.text
                for block, is_content in zip(candidates, labels)
                if is_content
            ]
    return "\n".join(lines)


def _clear_wrapper_boilerplate(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate marker on blocks in a page wrapper, such as an enclosing form.

    An element is a wrapper if it contains an article's headline and most of the page's text, and
    there is no article or main element outside the boilerplate.
    """
    if any(block.centrality and not block.furniture for block in blocks):
        return blocks
    lengths = Counter()
    for block in blocks:
        lengths[block.furniture] += len(block.text)
    half_length = lengths.total() / 2
    headlines = (
        block for block in blocks if block.tag == "h1" and block.centrality == 2
    )
    wrappers = {
        block.furniture for block in headlines if lengths[block.furniture] > half_length
    }
    return [b._replace(furniture=0) if b.furniture in wrappers else b for b in blocks]


def _classify_block(block: Block, rules: BlockRules) -> bool | None:
    """Return the first-pass label: True for content, False for boilerplate, None if ambiguous."""
    max_link_density = (
        rules.max_article_link_density if block.centrality else rules.max_link_density
    )
    if block.furniture or block.link_density > max_link_density:
        return False
    if len(block.text) < rules.min_length:
        return None
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= rules.min_stop_word_density
        and len(block.text) >= rules.sure_length
    ):
        return True
    return None if stop_word_density or block.centrality else False


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[bool | None], in_article: bool
) -> list[bool]:
    """Label ambiguous blocks from their nearest classified neighbours (second pass).

    Inside an article or main element, the boundaries count as content and a block is kept if
    either neighbour is content. Otherwise the closer neighbour in the DOM tree determines the
    label, and a headline is also kept if it is followed by content.
    """
    proximities = [block.kinship for block in blocks]
    boundary = (min(proximities[1:], default=0), in_article)
    preceding = _forward_fill_labels(
        blocks, labels, [math.inf, *proximities[1:]], boundary
    )
    following = _forward_fill_labels(
        blocks[::-1], labels[::-1], [math.inf, *proximities[:0:-1]], boundary
    )[::-1]
    if in_article:
        return [left or right for (_, left), (_, right) in zip(preceding, following)]
    return [
        max(left, right)[1] or (block.tag == "h1" and right[1])
        for block, left, right in zip(blocks, preceding, following)
    ]


def _forward_fill_labels(
    blocks: Sequence[Block],
    labels: Sequence[bool | None],
    proximities: Sequence[float],
    boundary: tuple[float, bool],
) -> list[tuple[float, bool]]:
    """Return the proximity and label of the last classified block at or before each block.

    Proximity is closeness in the DOM tree (``Block.kinship``). A content label wins ties only for
    blocks within the content block's own parent.
    """
    filled, (proximity, last_label), depth = [], boundary, 0
    for block, label, proximity_to_previous in zip(blocks, labels, proximities):
        proximity = min(proximity, proximity_to_previous)
        if label is not None:
            proximity = math.inf
            last_label = label
            depth = block.depth
        filled.append(
            (proximity - 0.5 * (last_label and proximity < depth), last_label)
        )
    return filled
