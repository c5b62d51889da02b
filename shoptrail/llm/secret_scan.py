"""Secret scanning: a random forest separates credentials from hashes, names and placeholders.

A single high-recall regex extracts candidate keys, tokens and passwords. The features and the
fitted forest are all column expressions, so no Python runs on the executors, and the document
texts are never shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from shoptrail.llm.text import let, matches
from shoptrail.llm.trees import TreeEnsemble, bounded_sample, fit_forest

CONTEXT_CHARS = 48
MAX_TRAINING_FINDINGS = 200_000

# Common English and programming words that appear in identifiers and placeholders.
DICTIONARY = tuple(
    "abstract access account add admin and api app application array auth base bean bucket buffer "
    "build button cache change check class client code color component config connection content "
    "context controller count create current data database date default delete demo docs document "
    "dummy element email encode env environ error event example exception factory field file for "
    "form format from get handler header here home http image index info input insert install "
    "item json key label layout level lib line list load local log main manager max message model "
    "module name new node none null number object option order output package page parse pass "
    "password path placeholder private product project provider proxy public query read release "
    "replace report request resource response result sample secret server service session set "
    "settings size source src state static store stream string style system table test text the "
    "this time token type update url user usr util value version view window with word your".split()
)

_TOKEN_CHAR_PATTERN = r"[\w+/-]"
_URL_SCHEME_PATTERN = r"[\w+]{1,30}://"
_PRIVATE_KEY_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"
_CANDIDATE_PATTERN = rf"""(?x)(?<!{_TOKEN_CHAR_PATTERN})(?:
      (?-x:-----BEGIN {_PRIVATE_KEY_PATTERN}(?:[A-Za-z0-9+/=\s]++-----END {_PRIVATE_KEY_PATTERN})?)
    | (?<=:)[^\s:/@"']{{4,}}+(?=@[\w-]++[.:/])                   # the password in a URL
    | (?<=[:=][\x20\t]{{0,3}}["'])(?!{_URL_SCHEME_PATTERN})[^\s"']{{6,}}+       # an assigned value in quotes
    | (?<=[:=][\x20\t]{{0,3}})(?!{_URL_SCHEME_PATTERN}|//|=)[^\s"',;&]{{6,}}+   # or without
    | (?={_TOKEN_CHAR_PATTERN}{{16}})(?={_TOKEN_CHAR_PATTERN}+?[0-9A-Z])                   # a long run that is no plain word
      {_TOKEN_CHAR_PATTERN}++(?:\.[\w-]{{10,}}+){{0,2}}={{0,2}}
)"""

# Key prefixes of well-known providers and formats.
_SECRET_PREFIX_PATTERN = (
    r"^(?:A[KS]IA[A-Z0-9]{16}$|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|hf_|npm_|SG\.|sk-|[rs]k_live_"
    r"|xox[abprs]-|-----BEGIN)"
)
_SECRET_KEYWORD_PATTERN = (
    r"secret|passw(?:or)?d|pwd|pass\b|token|key|credential|bearer|auth(?:orization)?\b"
)
_NON_SECRET_KEYWORD_PATTERN = r"commit|sha\d*|md5|hash|checksum|digest|integrity|etag|(?:\b|_|uu)id|version|public"
_PLACEHOLDER_PATTERN = r"example|sample|dummy|fake|placeholder|change.?me|your|redacted"
_PATH_PATTERNS = {
    "in_tests": r"test|spec|fixture|mock|example|sample|docs?/|readme",
    "in_settings": r"\.env|conf|settings|secret|credential|\.(?:ya?ml|ini|toml|properties|pem|tf)$",
    "in_generated": r"lock|\.sum$|\.min\.|\.svg$|\.map$",
}


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: TreeEnsemble
    dictionary: Sequence[str]


def find_secret_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets with their surrounding context.

    Returns ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``. Label these rows
    for :func:`train_secret_model`. ``path_col`` names the column with each document's source path;
    the column may be absent. ``start`` is an offset in code points.
    """
    text = col("text")

    def attach_context(segments: Column) -> Column:
        gaps = segments["gaps"]
        values = segments["values"]
        context_chars = lit(CONTEXT_CHARS)

        def build_candidate(value: Column, index: Column) -> Column:
            # A long identifier is itself a candidate, but must still be context for the next value.
            before = concat_ws("", get(values, index - 1), gaps[index])
            return struct(
                index.alias("number"),
                value.alias("value"),
                right(before, context_chars).alias("before"),
                left(gaps[index + 1], context_chars).alias("after"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
            )

        return transform(values, build_candidate)

    gaps = split(text, _CANDIDATE_PATTERN)
    values = matches(text, _CANDIDATE_PATTERN)
    source_path = col(path_col) if path_col in docs.columns else lit(None)
    candidates = docs.filter(text.rlike(_CANDIDATE_PATTERN)).select(
        "doc_id",
        source_path.cast("string").alias("path"),
        xxhash64(text).alias("text_hash"),
        inline(let(struct(gaps.alias("gaps"), values.alias("values")), attach_context)),
    )
    doc_window = Window.partitionBy("doc_id", "path", "text_hash").orderBy("number")
    start = (F.sum("advance").over(doc_window) - F.length("value")).alias("start")
    # Duplicate rows are merged map-side, so a task receives only one text's worth of candidates.
    return candidates.distinct().select(
        "doc_id", "path", start, "value", "before", "after"
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretModel:
    """Train the classifier on at most ``max_findings`` labelled candidates.

    ``findings`` holds rows from :func:`find_secret_candidates` with a boolean ``is_secret`` label.
    """
    labelled = findings.select(
        "path", "value", "before", "after", col("is_secret").alias("label")
    )
    sample = bounded_sample(labelled.dropna(subset=["value", "label"]), max_findings)
    features = _build_features(dictionary)
    forest = fit_forest(sample.withColumns(features), list(features), trees=51, depth=9)
    return SecretModel(forest, dictionary)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the candidates whose ``score`` is at least ``min_score``.

    Findings are located by ``doc_id``, ``path``, ``start`` and ``end``. The secret itself is
    omitted: ``preview`` has at most its first four characters, and ``sha256`` identifies other
    occurrences of the same secret.

    Null and empty texts have no findings. Null ids and paths pass through, and rows with the same
    id, path and text are reported once. Other columns are ignored; empty input gives empty output.
    """
    featurized = find_secret_candidates(docs, path_col).withColumns(
        _build_features(model.dictionary)
    )
    length = F.length("value")
    scored = featurized.select(
        "*", explode(array(model.forest.column())).alias("score")
    )
    return scored.filter(col("score") >= min_score).select(
        "doc_id",
        "path",
        "start",
        (col("start") + length).alias("end"),
        left("value", least(lit(4), (length / 5).cast("int"))).alias("preview"),
        sha2("value", 256).alias("sha256"),
        F.round("score", 6).alias("score"),
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value = col("value")
    path, before, after = (
        lower(coalesce(c, lit(""))) for c in ("path", "before", "after")
    )
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def normalize_by_length(count: Column) -> Column:
        return count / greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return normalize_by_length(regexp_count(value, lit(pattern)))

    features = {
        "length": F.length(value),
        "variety": size(array_distinct(split(value, ""))),
        "digit_share": match_rate("[0-9]"),
        "capital_share": match_rate("[A-Z]"),
        "symbol_share": match_rate("[^A-Za-z0-9]"),
        "class_changes": match_rate("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "syllable_changes": match_rate("(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        "repeated_characters": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - normalize_by_length(
            F.length(regexp_replace(lower(value), dictionary_pattern, ""))
        ),
        "is_hex": value.rlike("^[0-9A-Fa-f]+$"),
        "has_known_prefix": value.rlike(_SECRET_PREFIX_PATTERN),
        "is_stand_in": value.rlike(
            rf"(?i){_PLACEHOLDER_PATTERN}|xxxx|\*\*\*\*|^[$<{{%]|[(\[]$|\(.*\)$"
        ),
        "is_assigned": before.rlike(r"""[:=]\s*["']?\z"""),
        "is_quoted": before.rlike(r"""["']\z""") & after.rlike("""^["']"""),
        "is_in_url": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
        "follows_secret_word": before.rlike(
            rf"(?:{_SECRET_KEYWORD_PATTERN})(?: is)?\W{{0,6}}\z"
        ),
        "follows_harmless_word": before.rlike(
            rf"(?:{_NON_SECRET_KEYWORD_PATTERN})(?:.key)?\W{{0,6}}\z"
        ),
        "near_secret_word": concat_ws(" ", before, after).rlike(
            _SECRET_KEYWORD_PATTERN
        ),
        "near_stand_in_word": concat_ws(" ", before, after).rlike(_PLACEHOLDER_PATTERN),
        **{name: path.rlike(pattern) for name, pattern in _PATH_PATTERNS.items()},
    }
    return {name: feature.cast("double") for name, feature in features.items()}
