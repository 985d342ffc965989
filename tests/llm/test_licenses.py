import re

import pytest

from retailmart.llm import queries
from retailmart.llm.license_templates import TEMPLATES
from retailmart.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text, table

PASSAGE_END_PATTERNS = (r"\Z", r"\n(?:[^\w\n]|_)*\n", r"\n", r"[.!?]\s")


def extract_bigrams(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return list(zip(words, words[1:], strict=False))


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(extract_bigrams(text))


def find_window_matches(text: str, templates, threshold: float) -> list[tuple]:
    text_bigrams = extract_bigrams(text)
    distinct_bigrams = bigrams(text)
    windows = []
    for name, template in templates:
        template_bigrams, window_size = bigrams(template), len(
            extract_bigrams(template)
        )
        for start in (
            range(len(text_bigrams) - window_size + 1)
            if template_bigrams & distinct_bigrams
            else ()
        ):
            window_bigrams = set(text_bigrams[start : start + window_size])
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= threshold:
                match_positions = [
                    pos
                    for pos in range(start, start + window_size)
                    if text_bigrams[pos] in template_bigrams
                ]
                windows.append((match_positions[0], match_positions[-1], -dice, name))
    best_matches, best_end = [], -1
    for match_start, match_end, neg_dice, name in sorted(windows):
        if match_start > best_end:
            best_matches.append((0, set()))
        if neg_dice < best_matches[-1][0]:
            best_matches[-1], best_end = (neg_dice, {name}), match_end
        elif neg_dice == best_matches[-1][0]:
            best_matches[-1][1].add(name)
    return [
        (neg_dice, name)
        for neg_dice, names in best_matches
        if len(names) == 1 or neg_dice == -1
        for name in names
    ]


def brute_force_license_matches(
    texts: dict[int, str | None], templates=TEMPLATES, threshold: float = 0.8
) -> list[tuple]:
    """Compare every passage and sliding window with every template, without pruning."""
    tokenized_templates, rows = [
        (name, template_bigrams)
        for name, template in templates
        if (template_bigrams := bigrams(template))
    ], []
    for doc_id, text in texts.items():
        passages = [
            passage
            for pattern in PASSAGE_END_PATTERNS
            for passage in re.split(pattern, text or "")
        ]
        best_matches = [
            min(
                (
                    -2
                    * len(passage_bigrams & license_bigrams)
                    / (len(passage_bigrams) + len(license_bigrams)),
                    name,
                )
                for name, license_bigrams in tokenized_templates
            )
            for passage_bigrams in map(bigrams, passages)
        ]
        matches = sorted(match for match in best_matches if -match[0] >= threshold)
        matches = sorted(
            matches + sorted(find_window_matches(text or "", templates, threshold)),
            key=lambda match: match[0],
        )
        names = list(dict.fromkeys(name for _, name in matches))
        rows.append(
            (doc_id, names[0], -matches[0][0], names)
            if matches
            else (doc_id, None, None, [])
        )
    return rows


def test_detects_license_notices_at_any_position(spark):
    mit_notice = next(
        text for _, text in TEMPLATES if text.startswith("Permission is hereby")
    ).replace(", ", ",\n# ")
    cases = {
        f"{generate_text(0, 30_000)}\nRELEASED under the MIT licence!!": ["MIT"],
        f"{generate_text(1, 40)}. Licensed under CC BY-NC 4.0. {generate_text(2, 40)}": [
            "CC-BY-NC-4.0"
        ],
        f"{generate_text(3, 80)}\n#\n# {mit_notice}\n#\n{generate_text(4, 80)}": [
            "MIT"
        ],
        "All rights reserved.\nThis file is licensed under the GNU General Public License, version 2.": [
            "LicenseRef-All-Rights-Reserved",
            "GPL-2.0",
        ],
        "The fish was released under the terms of a license to fish.": [],
    }
    assert_same_rows(
        scan_licenses(create_documents_df(spark, cases)).select("text", "licenses"),
        cases.items(),
    )


def test_each_inline_template_matches_only_its_license(spark):
    cases = [
        (
            f"{generate_text(1, 20)} {text.rstrip('.')} {generate_text(2, 20)}",
            1.0,
            [name],
        )
        for name, text in TEMPLATES
    ]
    licenses_df = scan_licenses(
        create_documents_df(spark, [text for text, *_ in cases])
    )
    assert_same_rows(licenses_df.select("text", "dice", "licenses"), cases)


def test_sliding_windows_detect_fuzzy_and_adjacent_notices_without_false_positives(
    spark,
):
    mpl_notice = next(
        text for _, text in TEMPLATES if text.startswith("This Source Code")
    )
    gpl_prefix = "licensed under the GNU General Public License, version"
    # The company and its notices are fictional test data.
    cases = {
        "Copyright 2020 Acme Inc, all rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"{generate_text(1, 20)} {mpl_notice.replace('obtain', 'get')} {generate_text(2, 20)}": [
            "MPL-2.0"
        ],
        f"{generate_text(1, 20)} {gpl_prefix} 3 {gpl_prefix} 2 {generate_text(2, 20)}": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        f"{gpl_prefix} 3 and {generate_text(3, 9)} " * 2000: ["GPL-3.0"],
        "This project is licensed under the terms of the agreement that you signed with Acme.": [],
    }
    assert_same_rows(
        scan_licenses(create_documents_df(spark, cases)).select("text", "licenses"),
        cases.items(),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    templates = [
        (f"L{seed % 9}", generate_text(seed, seed % 12, 5)) for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 25, 6).replace("w5", "\n") for seed in range(150)),
        templates[7][1],
    ]
    licenses_df = scan_licenses(
        create_documents_df(spark, texts), templates, threshold
    ).select("doc_id", "license", "dice", "licenses")
    assert_same_rows(
        licenses_df,
        brute_force_license_matches(dict(enumerate(texts)), templates, threshold),
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark):
    docs = table(
        spark,
        [(None, "Released under the MIT License.")] * 2,
        "doc_id long, text string",
    )
    licenses_df = scan_licenses(
        support.with_conflicting_columns(docs, "license", "licenses", "dice")
    )
    assert_same_rows(
        licenses_df.select("row", "license", "dice", "licenses"),
        [("row", "MIT", 1.0, ["MIT"])] * 2,
    )
    assert_same_rows(
        scan_licenses(docs, []).select("license", "licenses"), [(None, [])] * 2
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force_without_python_udfs_or_shuffle(
    spark, generated_exports
):
    report_df = queries.license_report(spark, generated_exports)
    support.assert_no_python_udfs(report_df)
    assert "Exchange" not in get_physical_plan(report_df)
    texts = {
        row["doc_id"]: row["text"]
        for row in support.read(generated_exports, "documents")
    }
    assert_same_rows(report_df, brute_force_license_matches(texts))
