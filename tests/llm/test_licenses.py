import random
import re

import pytest

from fieldtally.llm.license_notices import NOTICES
from fieldtally.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    numbered,
    prose,
    random_sentence,
)


def _tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def _shingles(text: str | None) -> set[tuple]:
    words = _tokenize(text)
    return set(zip(words, words[1:], words[2:]))


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(1)
    templates = [(name, template) for name in NOTICES for template in NOTICES[name]]
    variants = [
        apply_random_edits(rng, template, num_edits).upper()
        for _, template in templates
        for num_edits in (0, 0, 1)
    ]
    texts = [
        f"{random_sentence(rng, rng.randrange(70))}\n{variant} {random_sentence(rng, rng.randrange(3))}"
        for variant in variants
    ]
    rows = numbered(
        [
            *texts,
            prose(rng),
            f"{prose(rng, 3000)} All rights\nreserved",
            "rights reserved, all",
        ]
    )
    rows += [rows[0], (None, *rows[3][1:]), *EDGE_CASE_ROWS]
    expected = {}
    for doc_id, text, *_ in rows:
        doc_shingles = _shingles(text)
        for name, template in templates:
            if (
                containment := len(_shingles(template) & doc_shingles)
                / len(_shingles(template))
            ) >= 0.8:
                expected[doc_id, name] = max(
                    containment, expected.get((doc_id, name), 0)
                )
    matches = scan_licenses(documents(spark, rows)).collect()
    assert len(matches) == len(expected) and min(expected.values()) < 1
    assert {
        (row.doc_id, row.license): row.containment for row in matches
    } == pytest.approx(expected)


def test_custom_templates_match_only_within_a_window(spark):
    filler = random_sentence(random.Random(2), 200)
    # Fictional license used only for this test.
    notices = {"home": ["FÜR den Hausgebrauch frei verwendbar"]}
    contiguous = f"{filler} Für den Hausgebrauch frei verwendbar. {filler}"
    scattered = f"für den hausgebrauch frei {filler} hausgebrauch frei verwendbar"
    (match,) = scan_licenses(
        documents(spark, numbered([contiguous, scattered])), notices
    ).collect()
    assert (
        match[:3] == (0, "home", 1)
        and 190 < match.first_word <= 200
        and 205 <= match.end_word < 215
    )


def test_reports_first_occurrence_of_repeated_notice(spark):
    text = 500 * f"{random_sentence(random.Random(3), 200)} All rights reserved.\n"
    (match,) = scan_licenses(documents(spark, numbered([text]))).collect()
    assert match == (0, "All-Rights-Reserved", 1, 199, 203)


@pytest.mark.parametrize(
    ("template", "window", "shared"), [(1, 2, 1), (5, 16, 4), (26, 64, 21)]
)
def test_lsh_band_count_bounds_false_negative_rate(template, window, shared):
    collision_prob = (shared / (template + window - shared)) ** 2
    num_bands = ScanSettings().bands(template, window)
    assert (
        (1 - collision_prob) ** num_bands
        <= 1e-4
        < (1 - collision_prob) ** (num_bands - 1)
    )


@pytest.mark.parametrize(
    "notices", [{}, {"short": ["Two words"]}, {"long": [50_000 * "word "]}]
)
def test_rejects_invalid_templates(spark, notices):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(documents(spark, []), notices)
