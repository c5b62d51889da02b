"""License detection with an exact set-similarity join between text blocks and license templates.

Tokens are word bigrams. Blocks overlap by half and are twice as long as the longest template, so
every notice fits entirely within some block, regardless of its position or line wrapping.
Tokens are sorted by ascending corpus frequency. Prefix, length and position filters (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008) never prune a block that contains
the required fraction of a template's tokens.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.llm.corpus import ROW_KEY, with_row_key
from shoptrail.llm.license_templates import LICENSE_PHRASES, TEMPLATES, LicenseTemplate
from shoptrail.llm.text import (
    ascii_lower,
    min_count_for_share,
    to_exact_fraction,
    let,
    matches,
    window_hashes,
)
from shoptrail.operators.joins import look_up
from shoptrail.workspace import Scratch, measure, stored

MATCH_THRESHOLD = 0.8

# Matches sequences of lowercase ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Detect licenses, returning ``doc_id``, ``n_words``, ``places``, ``labels`` and ``score``.

    ``places`` lists each match of ``phrases`` with its zero-based ``word`` offset and ``label``.
    ``labels`` is the sorted union of those labels and the best template's label per family from
    :func:`find_matching_blocks`. ``score`` is the highest containment, or 0 if no template matches.

    Null text is treated as empty. Every row is returned, including those with null or duplicate
    ids. Other columns are ignored. Empty input yields empty output.
    """
    best_match = F.max(struct("containment", "n_shared", "label"))
    template_matches = (
        _match_templates(docs, templates, threshold)
        .groupBy(*ROW_KEY, "family")
        .agg(best_match.alias("best"))
        .groupBy(*ROW_KEY)
        .agg(
            collect_set("best.label").alias("matched"),
            F.max("best.containment").alias("score"),
        )
    )

    def summarize_words(words: Column) -> Column:
        positions = _phrase_positions(words, phrases).alias("places")
        return array(struct(size(words).cast("long").alias("n_words"), positions))

    scanned = with_row_key(docs).select(
        *ROW_KEY, inline(let(_split_words(col("text")), summarize_words))
    )
    labels = array_union(col("places.label"), coalesce("matched", array()))
    return look_up(scanned, template_matches, ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        "places",
        sort_array(labels).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return one row per block and template with a containment of at least ``threshold``.

    Containment is the fraction of the template's distinct tokens found in the block. The columns
    are ``doc_id``, the block's ``start`` and exclusive ``end`` token offsets, the ``template``
    index, its ``family`` and ``label``, ``n_shared`` and ``containment``. The last block may extend
    past the end of the text. Rows with the same id and text are reported once.
    """
    return _match_templates(docs, templates, threshold).drop("text_hash")


def _split_words(text: Column) -> Column:
    return matches(ascii_lower(text), _WORD_PATTERN)


def _bigram_hashes(text: Column) -> Column:
    return window_hashes(matches(lower(text), _WORD_PATTERN), 2)


def _phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: str, label: str) -> Column:
        phrase_words = phrase.split()

        def match_at(_: Column, offset: Column) -> Column:
            is_match = array(
                *(get(words, offset + k) for k in range(len(phrase_words)))
            ) == lit(phrase_words)
            return when(
                is_match,
                struct(offset.cast("long").alias("word"), lit(label).alias("label")),
            )

        positions = array_compact(transform(words, match_at))
        return when(array_contains(words, phrase_words[0]), positions).otherwise(
            array()
        )

    positions_by_phrase = array(
        *(find_phrase(phrase, label) for phrase, label in phrases.items())
    )
    return sort_array(
        flatten(
            positions_by_phrase.cast("array<array<struct<word: long, label: string>>>")
        )
    )


def _match_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Match text blocks to templates. Each broadcast has at most one row per template token."""
    template_tokens = _tokenize_templates(docs.sparkSession, templates)
    stride = measure(template_tokens, longest=F.max("length")).longest or 1
    vocabulary = broadcast(template_tokens.select("token").distinct())
    doc_tokens = with_row_key(docs).select(
        *ROW_KEY, posexplode(_bigram_hashes(col("text"))).alias("at", "token")
    )

    with Scratch(docs.sparkSession) as scratch:
        # Drop tokens outside the template vocabulary, since they cannot contribute to an overlap.
        matched_tokens = scratch.store(doc_tokens.join(vocabulary, "token", "semi"))
        frequencies = broadcast(scratch.store(matched_tokens.groupBy("token").count()))
        sorted_tokens = sort_array(collect_set(struct("count", "token")))["token"]
        template_sets = (
            template_tokens.join(frequencies, "token", "left")
            .groupBy("template", "family", "label")
            .agg(sorted_tokens.alias("wanted"))
            .withColumn(
                "needed",
                min_count_for_share(to_exact_fraction(threshold), size("wanted")),
            )
        )
        stride_index = floor(col("at") / stride)
        blocks = (
            matched_tokens.join(frequencies, "token")
            .withColumn(
                "start",
                explode(array((stride_index - 1) * stride, stride_index * stride)),
            )
            .filter(col("start") >= 0)
            .groupBy(*ROW_KEY, "start", (col("start") + 2 * stride).alias("end"))
            .agg(sorted_tokens.alias("held"))
        )
        return stored(_containment_join(blocks, scratch.store(template_sets)))


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    entries = array(*(struct(*map(lit, template)) for template in templates))
    entries = entries.cast("array<struct<family: string, label: string, text: string>>")
    tokens = _bigram_hashes(col("entry.text"))
    return (
        spark.range(1)
        .select(posexplode(entries).alias("template", "entry"))
        .select(
            "template",
            "entry.family",
            "entry.label",
            size(tokens).alias("length"),
            explode(tokens).alias("token"),
        )
    )


def _containment_join(blocks: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Join blocks to template prefixes, apply length and position filters, and verify containment."""
    min_overlap = col("needed")
    prefix = F.slice("wanted", 1, size("wanted") - min_overlap + 1)
    prefixes = template_sets.select(
        "template", "needed", explode(prefix).alias("token")
    )
    probes = blocks.select("*", posexplode("held").alias("position", "token"))
    return (
        probes.join(broadcast(prefixes), "token")
        .filter(size("held") >= min_overlap)
        .filter(size("held") - col("position") >= min_overlap)
        .join(broadcast(template_sets.drop("needed")), "template")
        .withColumn("shared", array_intersect("held", "wanted"))
        # A pair can join on several tokens; deduplicate by keeping only its first shared token.
        .filter((size("shared") >= min_overlap) & (get("shared", 0) == col("token")))
        .select(
            *ROW_KEY,
            "start",
            "end",
            "template",
            "family",
            "label",
            size("shared").alias("n_shared"),
            (size("shared") / size("wanted")).alias("containment"),
        )
    )
