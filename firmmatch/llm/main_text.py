"""Extract the main text of web pages with two-pass, rule-based boilerplate removal.

The first pass classifies each block as good, bad or undecided from its length, link density and
stop-word density. The second resolves undecided blocks from their nearest good or bad neighbours.
Python only parses the HTML into blocks; the rules are Spark expressions, and nothing is shuffled.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    col,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from firmmatch.llm.corpus import evaluate_once
from firmmatch.llm.features import iter_text_batches
from firmmatch.llm.html_blocks import Block, page_blocks
from firmmatch.validation import require_columns

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a about an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or she so that the their there they this to was we were which who will with you
    au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous ou par pas plus
    pour que qui se son sont sur un une vous à
    als auch auf aus bei das dem den der die ein eine einer er es für hat ich im ist mit nach nicht
    sich sie sind und von wie wird zu
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)

_BAD, _SHORT, _LIKELY, _GOOD = range(4)

_BLOCK_FIELD_TYPES = [pa.string(), *[pa.float64()] * 2, *[pa.int32()] * 4, pa.bool_()]
_BLOCK_LIST_TYPE = pa.list_(pa.struct(zip(Block._fields, _BLOCK_FIELD_TYPES)))


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, densities from 0 to 1."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles
    and elements marked up as menus, headers, footers, sidebars, notices, adverts, forms or comments
    are excluded, unless a form or an element also marked as content wraps text with a title. All
    other blocks are classified by the rules, which use the markup only as a hint.

    Pages are never truncated; a null, empty or boilerplate-only page produces an empty string. All
    rows, including duplicates, and all other columns are preserved, except that an existing
    ``text`` column is overwritten.
    """
    require_columns(pages, ["html"])
    parse_page = partial(
        page_blocks, stop_words=rules.stop_words, shortest_article=rules.long
    )

    @arrow_udf(from_arrow_type(_BLOCK_LIST_TYPE))
    def parse_blocks(html: pa.Array) -> pa.Array:
        parsed_batches = (
            list(map(parse_page, batch)) for batch in iter_text_batches(html)
        )
        return pa.concat_arrays(
            [pa.array(parsed, _BLOCK_LIST_TYPE) for parsed in parsed_batches]
        )

    parsed_pages = pages.withColumn(
        "text", parse_blocks(expr("make_valid_utf8(coalesce(html, ''))"))
    )
    classified_blocks = _classify_blocks(col("text"), rules)
    content_blocks = evaluate_once(classified_blocks, _select_content_blocks)
    return parsed_pages.withColumn(
        "text", array_join(content_blocks["text"], "\n")
    ).drop("html")


def _classify_blocks(blocks: Column, rules: BlockRules) -> Column:
    """Classify each block as good, bad or undecided (likely or short).

    Inside a marked-up article, only link density makes a block bad, since tables, code and other
    languages also have few stop words. A negative markup hint downgrades a block by one label.
    """

    def classify_block(block: Column, index: Column) -> Column:
        length = F.length(block.text)
        has_content_hint = block.hint > 0
        is_prose = (length >= rules.long) & (
            block.stop_word_density >= rules.many_stop_words
        )
        base_label = (
            when(is_prose, _GOOD)
            .when(has_content_hint, _LIKELY)
            .when(length < rules.short, _SHORT)
            .when(block.stop_word_density >= rules.few_stop_words, _LIKELY)
            .otherwise(_BAD)
        )
        link_density_limit = when(has_content_hint, rules.max_link_density_in_article)
        min_label = when(block.in_story & (block.heading_level > 0), _SHORT).otherwise(
            _BAD
        )
        label = (
            when(
                block.link_density
                > link_density_limit.otherwise(rules.max_link_density),
                _BAD,
            )
            .when(block.hint < 0, greatest(base_label - 1, min_label))
            .otherwise(base_label)
        )
        return block.withField("label", label).withField("place", index)

    return transform(blocks, classify_block)


def _select_content_blocks(blocks: Column) -> Column:
    """Return the good blocks and the undecided blocks that resolve to good from their context."""

    def make_anchor(
        index: Column, is_good: Column, parent: Column, part: Column
    ) -> Column:
        fields = {"place": index, "good": is_good, "parent": parent, "part": part}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def make_sentinel(index: Column) -> Column:
        return array(make_anchor(index, lit(False), lit(-1), lit(None).cast("int")))

    def filter_segments(anchors: Column, has_prose: Column) -> Column:
        def filter_segment(prev_anchor: Column, next_anchor: Column) -> Column:
            segment = F.slice(
                blocks, prev_anchor.place + 2, next_anchor.place - prev_anchor.place
            )
            return F.filter(
                segment,
                lambda block: _should_keep_block(
                    block, prev_anchor, next_anchor, has_prose
                ),
            )

        prev_anchors, next_anchors = (
            F.slice(anchors, start, size(anchors) - 1) for start in (1, 2)
        )
        return flatten(zip_with(prev_anchors, next_anchors, filter_segment))

    def select_blocks(anchors: Column) -> Column:
        return evaluate_once(
            array_contains(anchors.good, True),
            lambda has_prose: filter_segments(anchors, has_prose),
        )

    block_anchors = transform(
        F.filter(blocks, lambda block: block.label.isin(_GOOD, _BAD)),
        lambda block: make_anchor(
            block.place, block.label == _GOOD, block.parent, block.part
        ),
    )
    return evaluate_once(
        concat(make_sentinel(lit(-1)), block_anchors, make_sentinel(size(blocks))),
        select_blocks,
    )


def _should_keep_block(
    block: Column, prev_anchor: Column, next_anchor: Column, has_prose: Column
) -> Column:
    """Return whether to keep a block, given its nearest good or bad neighbours (anchors).

    An undecided block takes the anchors' label if they agree. Otherwise a likely block is kept, and
    a short one only if it shares the good anchor's parent or is a heading before it.

    An anchor outside the block's ``part`` is replaced by the part boundary. Boundaries count as
    bad, except those of the article when it is marked up or the page has no good block, which
    preserves articles made of short paragraphs. An undecided title is always kept if the next
    anchor is good.
    """
    boundary_is_good = block.in_story & ((block.part != 0) | ~has_prose)
    prev_is_good, next_is_good = (
        when(anchor.part == block.part, anchor.good).otherwise(boundary_is_good)
        for anchor in (prev_anchor, next_anchor)
    )
    good_parent = when(prev_is_good, prev_anchor.parent).otherwise(next_anchor.parent)
    is_related = (block.parent == good_parent) | (
        (block.heading_level > 0) & next_is_good
    )
    return (
        when(block.label.isin(_GOOD, _BAD), block.label == _GOOD)
        .when((block.heading_level == 1) & next_anchor.good, True)
        .when(prev_is_good == next_is_good, prev_is_good)
        .otherwise((block.label == _LIKELY) | is_related)
    )
