"""Tests for HTML extraction. All pages, including the malformed ones, are synthetic."""

import random
from itertools import compress, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.dom import Nodes
from shoptrail.llm.extraction import (
    decode,
    extract_main_text,
    compute_node_features,
    train_extractor,
)
from tests.llm.samples import prose
from tests.samples import table, collect_sorted_tuples

MARKUP_TOKENS = "<p> </p> <div> </div> <a> <h1> <li> <svg> </svg> <script> <!-- <![ <? < &#x word".split()


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p><b>un<i>closed</i><br>bold<p>next", ["unclosed bold", "next"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- b -->c",
            ["ac"],
        ),
        (
            "<li> a &amp;amp;\n&#233;&lt;b&gt; <li>b</ul></div>c",
            ["a &amp; é<b>", "b c"],
        ),
        (
            "<div>a<p>b</p>c</div><svg><text>d</text></svg>1 < 2",
            ["a", "b", "c", "1 < 2"],
        ),
        ('<p>cut <a href="htt', ["cut"]),
    ],
)
def test_parses_html_into_decoded_text_blocks(html, blocks):
    assert list(filter(None, Nodes([html]).text)) == blocks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_TOKENS)).map("".join), min_size=3, max_size=3
    )
)
def test_node_features_are_independent_of_other_pages_in_batch(pages):
    batch = Nodes(pages)
    start, end = batch.roots[1:]
    batch_features = compute_node_features(batch)
    for name, values in compute_node_features(Nodes(pages[1:2])).items():
        assert values.tolist() == batch_features[name][start:end].tolist(), name


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_highest_scoring_valid_labeling(nodes):
    parents = [raw_parent % max(node, 1) for node, (raw_parent, _) in enumerate(nodes)]
    scores = [score for _, score in nodes]
    masks = product([False, True], repeat=len(nodes))
    valid = [
        mask
        for mask in masks
        if all(mask[parent] for parent in compress(parents, mask))
    ]

    actual = tuple(decode(parents, scores))
    assert actual in valid
    assert sum(compress(scores, actual)) == max(
        sum(compress(scores, mask)) for mask in valid
    )


def annotated(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    blocks = [prose(rng.randint(1, 60), (seed, n)) for n in range(rng.randint(1, 6))]
    boilerplate = prose(rng.randint(1, 200), seed)
    body = [f"<p>{block}</p>" for block in blocks]
    body.insert(
        rng.randint(0, len(body)), f'<div class="adSlot"><p>{boilerplate}</p></div>'
    )
    parts = [
        f"<nav><a>{boilerplate}</a></nav>",
        f'<div id="comments"><p>{boilerplate}</p></div>',
        "",
        "",
    ]
    parts = [*rng.sample(parts, 2), f"<article>{''.join(body)}</article>"]
    return "".join(rng.sample(parts, 3)), "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(annotated, range(150)), (None, None), ("", "")]
    return train_extractor(table(spark, "html string, main_text string", rows))


def test_extracts_main_text_from_unseen_pages(spark, model):
    pages_df = table(
        spark, "html string, main_text string", list(map(annotated, range(200, 300)))
    )
    actual = collect_sorted_tuples(
        extract_main_text(pages_df, model), "text", "main_text"
    )
    assert sum(text == main_text.replace("\n", " ") for text, main_text in actual) >= 98


def test_handles_edge_case_pages(spark, model):
    long_text = prose(300_000, 0)
    large_page = (
        f"<article><p>{long_text}</p><div class='ad'><p>Buy</p></div></article>"
    )
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (1, "", "old"),
        (2, "<div>" * 50_000),
        (3, large_page),
    ]
    schema = "page_id long, html string, text string"
    actual = collect_sorted_tuples(extract_main_text(table(spark, schema, rows), model))
    assert actual == [(None, ""), (1, ""), (1, ""), (2, ""), (3, long_text)]
    assert extract_main_text(table(spark, schema, []), model).count() == 0
