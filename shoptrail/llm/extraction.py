"""Main content extraction and boilerplate removal for HTML pages.

Boosted trees score each node on whether its subtree contains main text. Thresholding the scores
independently could keep a paragraph inside a dropped ad, so each page is decoded jointly: the
selection maximizes total log-odds, subject to every selected node having a selected parent.
Extraction requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shoptrail.llm.chunking import split_batches
from shoptrail.llm.dom import BOILERPLATE_FLAGS, HINT_FLAGS, Nodes
from shoptrail.llm.trees import TreeEnsemble, bounded_sample, fit_boosted

MAX_TRAINING_PAGES = 5_000

# Use small chunks to limit memory: a node has more features than bytes of markup.
_CHUNK_BYTES = 1024 * 1024

# Named arrays with one value per node.
_Columns = dict[str, np.ndarray]


def train_extractor(
    examples: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeEnsemble:
    """Train on up to ``max_pages`` rows of ``html`` and ``main_text`` (one block per line)."""
    sample = bounded_sample(examples.select("html", "main_text").dropna(), max_pages)
    feature_names = list(compute_node_features(Nodes([""])))
    schema = ", ".join(f"{name} double" for name in ("label", *feature_names))
    return fit_boosted(
        sample.mapInArrow(_label_nodes, schema), feature_names, trees=20, depth=6
    )


def extract_main_text(pages: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing the page's main content.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a space in document order. Scripts and styles are excluded. Null pages and pages with no
    article yield an empty string. Malformed markup is parsed best-effort, at any nesting depth.

    Rows are processed independently. An existing ``text`` column is overwritten; other columns are
    unchanged.
    """

    @arrow_udf("string")
    def extract_text(html_pages: pa.Array) -> pa.Array:
        texts = []
        for chunk in split_batches(
            [pa.record_batch({"html": html_pages})], "html", _CHUNK_BYTES
        ):
            nodes = Nodes(chunk["html"].to_pylist())
            features = compute_node_features(nodes)
            scores = model.scores(np.array([features[name] for name in model.features]))
            keep_mask = decode(nodes.parent, scores.tolist())
            for root in nodes.roots:
                texts.append(
                    " ".join(
                        nodes.text[node] for node in nodes.runs(root) if keep_mask[node]
                    )
                )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_text(make_valid_utf8("html"))).drop("html")


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log-odds, where keeping a node requires its parent.

    Parents must precede their children, and a root is its own parent.
    """
    subtree_scores = list(log_odds)
    for node in reversed(range(len(parents))):
        if parents[node] != node and subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def compute_node_features(nodes: Nodes) -> dict[str, np.ndarray]:
    """Compute hint, density, position and sibling features for every node."""
    tree = _TreeAggregator(nodes)
    flags = np.array(nodes.marks)
    node_stats = {flag: flags >> bit & 1 for bit, flag in enumerate(HINT_FLAGS)}
    node_stats["chars"] = np.array([len(text) for text in nodes.text])
    node_stats["prose"] = node_stats["chars"] - np.array(nodes.link_chars)

    features = _density_features(tree, node_stats)
    features |= _hint_features(tree, node_stats, features["prose_share"])
    features |= _position_features(
        tree, node_stats, features["in_clutter"] > 0, features["link_density"]
    )
    sibling_counts = np.bincount(tree.parent, minlength=len(tree.node))[tree.parent]
    features |= {
        "siblings": sibling_counts,
        "sibling_chars": features["chars"][tree.parent] / sibling_counts,
    }
    for name in ("link_density", "clean_share"):
        features[f"sibling_{name}"] = features[name][tree.parent]
        features[f"cousin_{name}"] = features[name][tree.parent[tree.parent]]
    return {name: values.astype(float) for name, values in features.items()}


class _TreeAggregator:
    """Vectorized, linear-time sums over the DOM trees of a batch of pages."""

    def __init__(self, nodes: Nodes):
        self.parent = np.array(nodes.parent)
        self.end = np.array(nodes.end)
        self.node = np.arange(len(self.parent))
        self.page = np.cumsum(self.parent == self.node) - 1
        self.root = np.array(nodes.roots)[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that start before each node on the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]


def _density_features(tree: _TreeAggregator, node_stats: _Columns) -> _Columns:
    """Compute text length, link density and prose (non-link text) features for each subtree."""
    is_text_node = node_stats["chars"] > 0
    chars = tree.below(node_stats["chars"])
    prose_chars = tree.below(node_stats["prose"])
    link_density = _safe_ratio(chars - prose_chars, chars)
    first_text_node = np.minimum.accumulate(
        np.where(is_text_node, tree.node, tree.node[-1])[::-1]
    )[::-1]
    first_text_node = np.minimum(first_text_node, tree.end - 1)
    return {
        "is_run": is_text_node,
        "chars": chars,
        "runs": tree.below(is_text_node),
        "chars_per_node": chars / (tree.end - tree.node),
        "link_density": link_density,
        "prose_share": _safe_ratio(prose_chars, prose_chars[tree.root]),
        "first_run_chars": chars[first_text_node],
        "first_run_link_density": link_density[first_text_node],
    }


def _hint_features(
    tree: _TreeAggregator, node_stats: _Columns, prose_share: np.ndarray
) -> _Columns:
    """Compute features from the tag and attribute hints of each node, its ancestors and descendants."""
    # A wrapper around all headlines and most of the prose is not boilerplate, regardless of its flags.
    headline_counts = tree.below(node_stats["headline"])
    is_wrapper = (headline_counts == np.maximum(headline_counts[tree.root], 1)) & (
        prose_share > 0.5
    )
    is_wrapper &= (
        tree.below(
            node_stats["paragraph"] | node_stats["article"] | node_stats["content"]
        )
        > 1
    )
    effective_flags = {
        flag: (
            node_stats[flag] * ~is_wrapper
            if flag in BOILERPLATE_FLAGS
            else node_stats[flag]
        )
        for flag in HINT_FLAGS
    }
    boilerplate_counts = tree.above(
        sum(effective_flags[flag] for flag in BOILERPLATE_FLAGS)
    )
    return {
        **{f"is_{flag}": node_stats[flag] for flag in HINT_FLAGS},
        **{f"in_{flag}": tree.above(effective_flags[flag]) for flag in HINT_FLAGS},
        "in_clutter": boilerplate_counts,
        "has_headline": headline_counts,
        "has_article": tree.below(node_stats["article"]),
        "page_has_article": tree.below(
            node_stats["article"] * (boilerplate_counts == 0)
        )[tree.root],
    }


def _position_features(
    tree: _TreeAggregator,
    node_stats: _Columns,
    in_boilerplate: np.ndarray,
    link_density: np.ndarray,
) -> _Columns:
    """Compute each node's position relative to the headline and clean (non-boilerplate) prose."""
    clean_chars = node_stats["prose"] * ~in_boilerplate
    page_clean_chars = tree.below(clean_chars)[tree.root]
    clean_share = _safe_ratio(tree.below(clean_chars), page_clean_chars)

    # The core is the element with the most clean prose in its own text and child paragraphs.
    container = np.where(
        node_stats["paragraph"][tree.parent] > 0, tree.parent[tree.parent], tree.parent
    )
    container_chars = np.bincount(container, clean_chars, len(tree.node))
    is_core = (container_chars > 0) & (
        container_chars
        == np.maximum.reduceat(container_chars, np.unique(tree.root))[tree.page]
    )

    # A story is an innermost element that contains both a headline and body text.
    titles = node_stats["headline"] * (link_density < 0.5)
    has_title_and_body = (tree.below(titles) > 0) & (
        tree.below(clean_chars * (tree.above(titles) == 0)) > 0
    )
    is_story = has_title_and_body & (tree.below(has_title_and_body) == 1)
    return {
        "depth": tree.above(np.ones(len(tree.node))),
        "clean_share": clean_share,
        "clean_share_before": _safe_ratio(tree.before(clean_chars), page_clean_chars),
        "in_core": tree.above(is_core),
        "steps_to_core": tree.above(tree.below(is_core) == 0),
        "in_story": tree.above(is_story),
        "story_share": _safe_ratio(
            tree.above(is_story * tree.below(clean_chars)), page_clean_chars
        ),
        "steps_to_headline": tree.above(tree.below(node_stats["headline"]) == 0),
        "headlines_before": tree.before(node_stats["headline"]),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield node features, labeled positive if text in the subtree aligns with a main text block."""
    for chunk in split_batches(batches, "html", _CHUNK_BYTES):
        nodes = Nodes(chunk["html"].to_pylist())
        is_main = np.zeros(len(nodes.parent))
        for root, main_text in zip(nodes.roots, chunk["main_text"].to_pylist()):
            text_nodes = nodes.runs(root)
            blocks = [" ".join(line.split()) for line in main_text.split("\n")]
            matcher = SequenceMatcher(
                None, [nodes.text[node] for node in text_nodes], blocks, False
            )
            for start, _, length in matcher.get_matching_blocks():
                is_main[text_nodes[start : start + length]] = 1
        label = (_TreeAggregator(nodes).below(is_main) > 0).astype(float)
        yield pa.record_batch({"label": label, **compute_node_features(nodes)})
