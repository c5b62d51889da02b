"""Tests for license detection."""

import random

from shoptrail.llm.license_templates import TEMPLATES, LicenseTemplate
from shoptrail.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.samples import documents, replace_words, prose, runs
from tests.samples import collect_sorted_tuples


def test_block_join_matches_brute_force(spark):
    rng = random.Random(7)
    notices = [rng.choices("abcdefgh", k=size) for size in (2, 3, 5, 6, 8, 11)]
    texts = [rng.choices("abcdefghi", k=rng.randrange(70)) for _ in range(200)]
    expected = []
    for doc_id, words in enumerate(texts):
        for start in range(0, len(words), 10):
            block_ngrams = set(runs(words, 2)[start : start + 20])
            for template_id, notice_ngrams in enumerate(
                set(runs(notice, 2)) for notice in notices
            ):
                if 5 * len(block_ngrams & notice_ngrams) >= 3 * len(notice_ngrams):
                    expected.append(
                        (doc_id, start, template_id, len(block_ngrams & notice_ngrams))
                    )

    docs_df = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    matches_df = find_matching_blocks(
        docs_df, [LicenseTemplate("", "", " ".join(words)) for words in notices], 0.6
    )
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "start", "template", "n_shared")
        == expected
    )


def test_detects_every_template_embedded_in_text(spark):
    wrapped = [template.text.upper().replace(" ", "\n * ", 3) for template in TEMPLATES]
    texts = [
        f"{prose(7 * n, n)} {text} {prose(50, -n)}" for n, text in enumerate(wrapped)
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, list(enumerate(texts))), phrases={})
    )
    assert [row[3:] for row in actual] == [
        ([template.label], 1.0) for template in TEMPLATES
    ]


def test_handles_phrases_reworded_notices_and_edge_cases(spark, plan_of):
    (mit_text,) = (
        template.text for template in TEMPLATES if "free of charge" in template.text
    )
    rows = [
        (None, "CC-BY; cc by\xa0sa, ÇC BY"),
        (1, None),
        *[(2, "All  rights_reserved")] * 2,
        (2, "a general license for the public"),
        (3, f"{prose(200_000, 0)} {replace_words(mit_text, 9)}"),
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_tuples(
        scanned_df, "doc_id", "n_words", "places.word", "labels", "score"
    ) == [
        (None, 6, [0], ["cc-by"], 1.0),
        (1, 0, [], [], 0.0),
        *[(2, 3, [0], ["reserved"], 1.0)] * 2,
        (2, 6, [], [], 0.0),
        (3, 200_020, [], ["mit"], 17 / 19),
    ]
    assert "Python" not in plan_of(scanned_df)
    assert scan_licenses(documents(spark, [])).count() == 0
