"""Recovery of parseable fields from truncated or corrupt quarantined messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    json_object_keys,
    lit,
    make_valid_utf8,
    regexp_substr,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.catalog import query
from shoptrail.functions.hits import present
from shoptrail.operators.cleaning import COUNTRY_RECODES
from shoptrail.operators.codec import flatten
from shoptrail.schema import MESSAGE_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.streaming.ingest import parse_and_clean_hits, rejected_messages
from shoptrail.streaming.runner import RunOptions, start_appending
from shoptrail.workspace import new_work_folder

# Match the opening brace of a flat JSON object and its members up to the first incomplete one. An
# unquoted literal is complete only if a delimiter follows it. U+FFFD marks invalid UTF-8 bytes.
_JSON_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1F\x{FFFD}]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_JSON_LITERAL_PATTERN = (
    r"(?:-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null)(?=[\s,}])"
)
_JSON_MEMBER_PATTERN = rf"\s*+{_JSON_STRING_PATTERN}\s*+:\s*+(?:{_JSON_STRING_PATTERN}|{_JSON_LITERAL_PATTERN})\s*+"
_INTACT_MEMBERS_PATTERN = (
    rf"\A\s*+\{{{_JSON_MEMBER_PATTERN}(?:,{_JSON_MEMBER_PATTERN})*+"
)


def salvage_hits(
    rejected: DataFrame, countries: Mapping[str, str | None] = COUNTRY_RECODES
) -> DataFrame:
    """Parse partial hits from the valid JSON prefix of each malformed message.

    Values are never inferred or completed. Fields after the corruption are null, so these hits are
    unsuitable for the main table. ``members_read`` is the number of JSON members recovered.
    """
    payload = make_valid_utf8(col("msg_value").cast("string"))
    repaired_json = concat(
        regexp_substr(payload, lit(_INTACT_MEMBERS_PATTERN)), lit("}")
    )
    malformed_messages = rejected.filter(col("reason") == "not_json_object")
    repaired_messages = (
        flatten(malformed_messages, struct(repaired_json.alias("closed")), MESSAGE_KEY)
        .filter(present("closed"))
        .select(
            *MESSAGE_KEY,
            size(json_object_keys("closed")).alias("members_read"),
            col("closed").cast("binary").alias("msg_value"),
        )
    )
    return parse_and_clean_hits(
        repaired_messages, countries, keep=[*MESSAGE_KEY, "members_read"]
    )


def start_salvage(
    rejected: DataFrame,
    table_path: str,
    progress_path: str,
    countries: Mapping[str, str | None] = COUNTRY_RECODES,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Append hits recovered from a stream of quarantined messages to a table, exactly once."""
    return start_appending(
        salvage_hits(rejected, countries), table_path, progress_path, options
    )


@query()
def salvage_damaged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover parseable fields from truncated messages to identify whose hits ingestion drops."""
    work_dir = new_work_folder(spark, "salvage")
    path = f"{work_dir}/hits"
    progress_path = f"{work_dir}/progress"
    rejected = rejected_messages(
        Dataset(spark, data_dir).topic().subscribe(spark, progress_path)
    )
    start_salvage(rejected, path, progress_path).awaitTermination()
    return LakeTable(path, salvage_hits(rejected).schema).read(spark)
