"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass
classifies each block by its length, link density and stop-word density. The second labels blocks that are
too short to classify using their nearest classified neighbours. Both passes are array expressions within
a page's row, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.arrays import total
from fundlake.llm.columns import let
from fundlake.llm.html_blocks import ARTICLE, MAIN, OUTSIDE, extract_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was we
    were which will with you
    als am auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())

_GOOD, _BAD, _NEAR_GOOD, _SHORT, _WORDLESS = "GBNSW"


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Element and class names are ignored unless ``trust_markup`` is set."""

    max_link_density: float = 0.4
    short_below: int = 70
    long_from: int = 200
    some_stop_words: float = 0.08
    many_stop_words: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS
    trust_markup: bool = True


DEFAULT_RULES = BlockRules()


def _count_non_link_chars(blocks: Column) -> Column:
    return total(
        F.transform(
            blocks, lambda block: F.length(block["text"]) - block["link_chars"]
        ),
        "long",
    )


def _select_content_region(rules: BlockRules, blocks: Column) -> Column:
    """Return the blocks of the first qualifying region: article, headline container, main region or whole page.

    Teasers are also marked up as articles, so a region must contain the headline or over a third of the text.
    The headline container may hold only a summary, so it must contain most of the text or two long blocks.
    """
    article, main = (
        F.filter(blocks, partial(_is_in_region, region)) for region in (ARTICLE, MAIN)
    )
    headline_region = F.filter(blocks, lambda block: block["headed"])

    def is_content(region: Column) -> Column:
        return F.array_contains(region["tag"], "h1") | (
            3 * _count_non_link_chars(region) > _count_non_link_chars(blocks)
        )

    long_blocks = F.filter(
        headline_region,
        lambda block: F.length(block["text"]) - block["link_chars"] >= rules.long_from,
    )
    has_body = (F.size(long_blocks) > 1) | (
        2 * _count_non_link_chars(headline_region) > _count_non_link_chars(blocks)
    )
    selected = (
        F.when(is_content(article), article)
        .when(has_body, headline_region)
        .when(is_content(main), main)
    )
    return selected.otherwise(blocks)


def _is_in_region(region: int, block: Column) -> Column:
    return block["region"] >= region


def _stop_word_density(text: Column, stop_words: frozenset[str]) -> Column:
    def compute_density(words: Column) -> Column:
        return F.size(
            F.filter(words, lambda word: word.isin(sorted(stop_words)))
        ) / F.size(words)

    return let(F.split(F.lower(text), " "), compute_density)


def _classify_block(block: Column, in_content: Column, rules: BlockRules) -> Column:
    """Label a block. In a marked-up content region, only link lists are bad; other non-prose blocks are near-good."""
    length = F.length(block["text"])
    is_heading = block["tag"].rlike("^h[1-6]$")
    is_link_list = (block["link_chars"] > length * rules.max_link_density) & ~(
        in_content & (is_heading | (block["tag"] == "p"))
    )

    def classify_by_density(density: Column) -> Column:
        return (
            F.when(
                (length >= rules.long_from) & (density >= rules.many_stop_words), _GOOD
            )
            .when(in_content | is_heading, _NEAR_GOOD)
            .when(length < rules.short_below, _SHORT)
            .when(density >= rules.some_stop_words, _NEAR_GOOD)
            .otherwise(_WORDLESS)
        )

    return F.when(is_link_list, _BAD).otherwise(
        let(_stop_word_density(block["text"], rules.stop_words), classify_by_density)
    )


def _promote_longest_block(blocks: Column, labels: Column) -> Column:
    """Label the longest non-bad block as good if the page is too short to have any good block."""
    lengths = F.zip_with(
        blocks,
        labels,
        lambda block, label: F.when(label != _BAD, F.length(block["text"])),
    )

    def promote(longest_position: Column) -> Column:
        return F.transform(
            labels,
            lambda label, i: F.when(i + 1 == longest_position, _GOOD).otherwise(label),
        )

    promoted = let(F.array_position(lengths, F.array_max(lengths)), promote)
    return F.when(F.array_contains(labels, _GOOD), labels).otherwise(promoted)


def _build_membership_mask(members: Column, max_value: Column) -> Column:
    """Return a boolean mask of which integers from 0 to ``max_value`` are in ``members``, which must be distinct."""

    def add_flag(numbers: Column, is_member: bool) -> Column:
        return F.transform(
            numbers,
            lambda number: F.struct(
                number.alias("number"), F.lit(is_member).alias("member")
            ),
        )

    non_members = F.array_except(F.sequence(F.lit(0), max_value), members)
    return F.sort_array(
        F.concat(add_flag(members, True), add_flag(non_members, False))
    )["member"]


def _relabel_siblings(blocks: Column, labels: Column) -> Column:
    """Label undecided blocks sharing a good block's tag and parent as near-good, and other wordless blocks as bad."""
    sibling_groups = blocks["family"]

    def relabel(has_good_block: Column) -> Column:
        def relabel_block(group_id: Column, label: Column) -> Column:
            should_promote = label.isin(_SHORT, _WORDLESS) & F.get(
                has_good_block, group_id
            )
            return (
                F.when(should_promote, _NEAR_GOOD)
                .when(label == _WORDLESS, _BAD)
                .otherwise(label)
            )

        return F.zip_with(sibling_groups, labels, relabel_block)

    good_groups = F.array_distinct(
        F.filter(sibling_groups, lambda _, i: F.get(labels, i) == _GOOD)
    )
    return let(
        let(
            good_groups,
            lambda members: _build_membership_mask(
                members, F.array_max(sibling_groups)
            ),
        ),
        relabel,
    )


def _classify_context_free(
    blocks: Column, in_content: Column, rules: BlockRules
) -> Column:
    """Return the first-pass labels as a string with one character per block."""
    labels = F.transform(
        blocks, lambda block: _classify_block(block, in_content, rules)
    )
    labels = let(labels, partial(_promote_longest_block, blocks))
    return F.array_join(let(labels, partial(_relabel_siblings, blocks)), "")


def classify_by_context(labels: Column, boundary_label: Column) -> Column:
    """Resolve a string of G (good), B (bad), N (near-good) and S (short) labels to G and B only.

    A run of undecided (N or S) blocks inherits its neighbours' label when both agree. ``boundary_label`` is
    used for the missing neighbour at either end. When the neighbours differ, the good label extends from
    the good side to the run's farthest near-good block.
    """

    def resolve_runs(runs: Column) -> Column:
        def resolve_run(run: Column, i: Column) -> Column:
            good_before = F.endswith(
                F.coalesce(F.get(runs, i - 1), boundary_label), F.lit(_GOOD)
            )
            good_after = F.startswith(
                F.coalesce(F.get(runs, i + 1), boundary_label), F.lit(_GOOD)
            )
            good_span = (
                F.when(good_before & good_after, run)
                .when(good_before, F.rtrim(run, F.lit(_SHORT)))
                .when(good_after, F.ltrim(run, F.lit(_SHORT)))
                .otherwise("")
            )
            good_labels = F.repeat(F.lit(_GOOD), F.length(good_span))
            size = F.length(run)
            inherited = F.when(good_before, F.rpad(good_labels, size, _BAD)).otherwise(
                F.lpad(good_labels, size, _BAD)
            )
            return F.when(F.left(run, F.lit(1)).isin(_GOOD, _BAD), run).otherwise(
                inherited
            )

        return F.array_join(F.transform(runs, resolve_run), "")

    return let(
        F.regexp_extract_all(
            labels, F.lit(f"[{_GOOD}{_BAD}]+|[{_NEAR_GOOD}{_SHORT}]+"), 0
        ),
        resolve_runs,
    )


def get_main_text(page: Column | str, rules: BlockRules = DEFAULT_RULES) -> Column:
    """Return a page's good blocks in order, one per line, or an empty string if the page is null or has none.

    Blocks marked up as boilerplate are removed first, as is everything outside the article if the page marks
    one. The boundaries of a marked-up article count as good neighbours, and page boundaries as bad ones.
    Missing and unmatched end tags are tolerated, and a truncated page yields the text it contains.
    """

    def extract_text(blocks: Column, in_content: Column) -> Column:
        labels = classify_by_context(
            _classify_context_free(blocks, in_content, rules),
            F.when(in_content, _GOOD).otherwise(_BAD),
        )
        lines = F.zip_with(
            blocks,
            F.split(labels, ""),
            lambda block, label: F.when(label == _GOOD, block["text"]),
        )
        return F.array_join(lines, "\n")

    if not rules.trust_markup:
        return let(
            extract_blocks(page), lambda blocks: extract_text(blocks, F.lit(False))
        )
    content = let(
        F.filter(extract_blocks(page), lambda block: ~block["furniture"]),
        partial(_select_content_region, rules),
    )
    return let(
        content,
        lambda blocks: let(
            ~F.array_contains(blocks["region"], OUTSIDE), partial(extract_text, blocks)
        ),
    )


def extract_main_text(
    pages: DataFrame, *, html: str = "html", rules: BlockRules = DEFAULT_RULES
) -> DataFrame:
    """Replace ``html`` with ``text`` (see :func:`get_main_text`) and its length in code points, ``n_chars``."""
    extracted = pages.withColumn("text", get_main_text(html, rules)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return extracted if html == "text" else extracted.drop(html)
