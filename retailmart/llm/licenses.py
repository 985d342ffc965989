"""License detection that matches passages to templates by the Dice coefficient of their word bigram sets.

Sets of sizes ``a`` and ``b`` can reach a coefficient ``t`` only if ``2 * min(a, b) >= t * (a + b)``, so most templates
are pruned by size alone. Applying the same bound to the template bigrams in the full text skips most documents before
they are split into passages. The remaining templates are also matched with a sliding window, scoring only windows that
contain enough of their bigrams. The scan is a single projection of built-in functions and needs no shuffle.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.frames import let
from retailmart.llm.license_templates import TEMPLATES

_MAX_TEMPLATE_BYTES = 16 << 20
# Delimiters for paragraphs (a line with no words), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")
_MATCHES_TYPE = "array<struct<negated_dice double, license string>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Annotate each row of ``documents`` with the licenses declared in its ``text``.

    ``templates`` are ``(license, text)`` pairs totalling at most 16 MB. They are compared with the full text and with
    each paragraph, line and sentence, ignoring case and punctuation and treating "licence" as "license". A passage
    matches its most similar template if the similarity is at least ``threshold``. Ties are broken by license id.

    Each template is also compared with every sliding window of the same word count, so verbatim matches are found at
    any position. Among overlapping windows that meet ``threshold``, only the best is kept. An inexact match that ties
    between several licenses is ambiguous and is discarded.

    Adds or replaces the columns ``licenses`` (all detected licenses, best first, with passages before windows on ties)
    and ``license`` and ``dice`` (the best match and its coefficient, or null if there is none). Null texts, and texts
    or templates with fewer than two words, never match. Duplicate rows are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if sum(len(text.encode()) for _, text in templates) > _MAX_TEMPLATE_BYTES:
        raise ValueError(
            "the templates are too large to travel with every task; scan for them in several runs"
        )
    template_bigrams = [
        (name, bigrams)
        for name, text in templates
        if (bigrams := _extract_template_bigrams(text))
    ]
    template_records = [
        {"license": name, "bigrams": sorted(set(bigrams)), "span": len(bigrams)}
        for name, bigrams in template_bigrams
    ]
    templates_col = F.from_json(
        F.lit(json.dumps(template_records)),
        "array<struct<license string, bigrams array<string>, span int>>",
    )
    vocabulary = sorted(
        {bigram for template in template_records for bigram in template["bigrams"]}
    )

    def filter_candidates(known_bigrams: Column) -> Column:
        """Return the templates that some subset of ``known_bigrams`` could match."""

        def is_candidate(template: Column) -> Column:
            min_shared = _min_shared_bigrams(template, threshold)
            return (F.size(known_bigrams) >= min_shared) & (
                F.size(F.array_intersect(template.bigrams, known_bigrams)) >= min_shared
            )

        return F.filter(templates_col, is_candidate)

    def find_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            return let(
                F.array_distinct(_extract_bigrams(passage)),
                lambda bigrams: _best_match(bigrams, candidates, threshold),
            )

        passages = F.array_distinct(
            F.concat(
                F.array("text"),
                *(F.split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS),
            )
        )
        windows = let(
            _extract_bigrams(F.col("text")),
            lambda bigrams: _find_matching_windows(
                bigrams, vocabulary, candidates, threshold
            ),
        )
        ranked = _rank_matches(
            F.array_compact(F.transform(passages, match_passage)),
            _resolve_overlapping_matches(windows),
        )
        return F.when(F.size(candidates) > 0, ranked)

    known_bigrams = F.array_distinct(
        F.filter(
            _extract_bigrams(F.col("text")), lambda bigram: bigram.isin(vocabulary)
        )
    )
    scanned_df = documents.withColumn(
        "licenses", let(let(known_bigrams, filter_candidates), find_matches)
    )
    return scanned_df.withColumns(
        {
            "license": F.get("licenses", 0).license,
            "dice": -F.get("licenses", 0).negated_dice,
            "licenses": F.coalesce(F.array_distinct("licenses.license"), F.array()),
        }
    )


def _rank_matches(*groups: Column) -> Column:
    """Merge the matches in ``groups`` and sort them best first, breaking ties by group order."""

    def add_group_index(index: int, matches: Column) -> Column:
        def to_sort_key(match: Column) -> Column:
            group = F.lit(index).alias("group")
            return F.struct(
                match.negated_dice.alias("negated_dice"),
                group,
                match.license.alias("license"),
            )

        return F.transform(matches, to_sort_key)

    return F.sort_array(
        F.concat(
            *(add_group_index(index, matches) for index, matches in enumerate(groups))
        )
    )


def _best_match(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Return the best match as ``(negated_dice, license)``, or null. Negation makes better matches sort first."""

    def passes_size_filter(template: Column) -> Column:
        return (
            _dice_coefficient(
                F.least(F.size(bigrams), F.size(template.bigrams)), bigrams, template
            )
            >= threshold
        )

    scored = F.transform(
        F.filter(templates, passes_size_filter),
        lambda template: _score_template(bigrams, template),
    )
    return F.array_min(F.filter(scored, lambda match: -match.negated_dice >= threshold))


def _find_matching_windows(
    bigrams: Column, vocabulary: list[str], templates: Column, threshold: float
) -> Column:
    """Return all matching windows as sorted ``(first, last, match)`` structs.

    ``first`` and ``last`` are the positions of the first and last bigrams shared with the template.
    """

    def scan_windows(template: Column, hits: Column) -> Column:
        min_hits = F.greatest(
            F.ceil(_min_shared_bigrams(template, threshold)).cast("int"), F.lit(1)
        )

        def match_from_hit(first_hit: Column, index: Column) -> Column:
            """Return the matching windows whose earliest hit is ``first_hit`` and that have ``min_hits`` or more."""

            def score_window(start: Column) -> Column:
                window_bigrams = F.array_distinct(
                    F.slice(bigrams, start + 1, template.span)
                )
                window_hits = F.filter(
                    F.slice(hits, index + 1, template.span),
                    lambda hit: hit < start + template.span,
                )
                match = let(
                    window_bigrams,
                    lambda distinct_bigrams: _score_template(
                        distinct_bigrams, template
                    ),
                )
                return F.struct(
                    first_hit.alias("first"),
                    F.array_max(window_hits).alias("last"),
                    match.alias("match"),
                )

            last_required_hit = F.get(hits, index + min_hits - 1)
            min_start = F.greatest(
                F.get(hits, index - 1) + 1,
                last_required_hit - template.span + 1,
                F.lit(0),
            )
            max_start = F.least(first_hit, F.size(bigrams) - template.span)
            scored = F.transform(F.sequence(min_start, max_start), score_window)
            matching = F.filter(
                scored, lambda window: -window.match.negated_dice >= threshold
            )
            return F.when(
                last_required_hit.isNotNull() & (min_start <= max_start), matching
            )

        return F.flatten(F.array_compact(F.transform(hits, match_from_hit)))

    def match_all_templates(known_positions: Column) -> Column:
        def match_template(template: Column) -> Column:
            hit_positions = F.filter(
                known_positions,
                lambda position: F.array_contains(template.bigrams, bigrams[position]),
            )
            return let(hit_positions, lambda hits: scan_windows(template, hits))

        return F.sort_array(F.flatten(F.transform(templates, match_template)))

    positions = F.transform(
        bigrams, lambda bigram, position: F.when(bigram.isin(vocabulary), position)
    )
    return let(F.array_compact(positions), match_all_templates)


def _resolve_overlapping_matches(windows: Column) -> Column:
    """Resolve sorted ``windows`` in one pass, keeping the current best until it ends or a better one overlaps it."""

    def build_state(
        resolved: Column, current_best: Column, last_position: Column
    ) -> Column:
        return F.struct(
            resolved.alias("found"),
            current_best.alias("leading"),
            last_position.alias("last"),
        )

    def finalize(acc: Column) -> Column:
        is_unique_or_exact = (F.size(acc.leading) == 1) | (
            F.get(acc.leading, 0).negated_dice == -1
        )
        return F.when(
            is_unique_or_exact, F.array_union(acc.found, acc.leading)
        ).otherwise(acc.found)

    def merge_window(acc: Column, window: Column) -> Column:
        window_matches = F.array(window.match)
        dice_gain = F.get(acc.leading, 0).negated_dice - window.match.negated_dice
        return (
            F.when(
                window.first > acc.last,
                build_state(finalize(acc), window_matches, window.last),
            )
            .when(dice_gain > 0, build_state(acc.found, window_matches, window.last))
            .when(
                dice_gain == 0,
                build_state(
                    acc.found, F.array_union(acc.leading, window_matches), acc.last
                ),
            )
            .otherwise(acc)
        )

    empty_matches = F.array().cast(_MATCHES_TYPE)
    return F.aggregate(
        windows,
        build_state(empty_matches, empty_matches, F.lit(-1)),
        merge_window,
        finalize,
    )


def _score_template(bigrams: Column, template: Column) -> Column:
    similarity = _dice_coefficient(
        F.size(F.array_intersect(bigrams, template.bigrams)), bigrams, template
    )
    return F.struct(
        (-similarity).alias("negated_dice"), template.license.alias("license")
    )


def _dice_coefficient(n_shared: Column, bigrams: Column, template: Column) -> Column:
    return 2 * n_shared / (F.size(bigrams) + F.size(template.bigrams))


def _min_shared_bigrams(template: Column, threshold: float) -> Column:
    """Return the minimum number of bigrams a set must share with ``template`` to match it."""
    return threshold / (2 - threshold) * F.size(template.bigrams) - 1e-9


def _extract_bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words,
            lambda word, prev_index: F.concat(words[prev_index], F.lit(" "), word),
        )

    normalized = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("licenc"), F.lit("licens")
    )
    return let(F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0), to_bigrams)


def _extract_template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return [f"{prev_word} {word}" for prev_word, word in pairwise(words)]
