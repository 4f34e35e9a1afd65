"""Convert message outcomes to typed results, quarantine rows and replies, and decode replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.functions.json_text import on_one_line
from wearily.operators.payloads import drop_empty_messages
from wearily.statuses import OK

# Placeholder for the score and timestamp of a rejected payload in a reply.
NO_SCORE = "nan"
REPLY_SCHEMA = "array<struct<userid: string, fas: string, timestamp: string>>"

RESULT_COLUMNS = ("user_pos", "userid", "status", "fas", "latest_day")


def payload_results(outcomes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return exactly one score or rejection per payload."""
    return drop_empty_messages(outcomes).select(*key, *RESULT_COLUMNS)


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Return malformed messages, which get no reply, with their ``reason`` and size in bytes."""
    n_bytes = F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("n_bytes")
    malformed = df.where(F.col("reason").isNotNull())
    return malformed.select("message_id", "received_at", "reason", n_bytes, "body")


def with_reply_fields(outcomes: DataFrame) -> DataFrame:
    """Add ``fas_text`` and ``timestamp_text``, formatted for a reply.

    Deep learning models output a vector, so their score is wrapped in brackets.
    """
    score = F.col("fas").cast("string")
    fas = F.when(
        F.col("deep_learning"), F.concat(F.lit("["), score, F.lit("]"))
    ).otherwise(score)
    midnight = F.concat(F.col("latest_day").cast("string"), F.lit(" 00:00:00"))
    return outcomes.withColumns(
        {
            "fas_text": F.coalesce(fas, F.lit(NO_SCORE)),
            "timestamp_text": F.coalesce(midnight, F.lit(NO_SCORE)),
        }
    )


def encode_replies(outcomes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build one ``reply`` per message whose body is a JSON array, with n_results and n_scored.

    A reply is a single line of JSON with results in payload order. It is smaller than its source
    message, which fit in one row, so groups stay small. With multiple models, ``key`` must include
    model_name.
    """
    element = F.format_string(
        '{"userid":%s,"fas":"%s","timestamp":"%s"}',
        F.coalesce(on_one_line(F.col("userid_json")), F.lit("null")),
        "fas_text",
        "timestamp_text",
    )
    indexed_element = F.when(
        F.col("user_pos").isNotNull(), F.struct("user_pos", element.alias("text"))
    )
    elements = F.array_join(F.sort_array(F.collect_list(indexed_element))["text"], ",")
    formatted = with_reply_fields(outcomes.where(F.col("reason").isNull()))
    return formatted.groupBy(*key).agg(
        F.concat(F.lit("["), elements, F.lit("]")).alias("reply"),
        F.count("user_pos").cast("int").alias("n_results"),
        F.count_if(F.col("status") == OK).cast("int").alias("n_scored"),
    )


def reply_messages(outcomes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return replies as rows of key and body, ready to publish or write to files."""
    return encode_replies(outcomes, key).select(*key, F.col("reply").alias("body"))


def decode_replies(replies: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode each reply ``body`` into one row per element; ``[]`` yields a row with user_pos -1."""
    # Quote integer userids to bypass the parser's limit on the number of digits.
    quoted = F.regexp_replace("body", r'\{"userid":(-?[0-9]++)', '{"userid":"$1"')
    elements = replies.select(
        *key,
        F.posexplode_outer(F.from_json(quoted, REPLY_SCHEMA)).alias(
            "user_pos", "result"
        ),
    )
    fas = F.col("result.fas")
    return elements.select(
        *key,
        F.coalesce("user_pos", F.lit(-1)).alias("user_pos"),
        "result.userid",
        F.when(fas != NO_SCORE, F.btrim(fas, F.lit("[]")).try_cast("double")).alias(
            "fas"
        ),
        F.col("result.timestamp").alias("reply_timestamp"),
    )
