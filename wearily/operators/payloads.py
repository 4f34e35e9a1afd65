"""Split messages into payloads and decode their nested feeds.

A message is a row whose ``body`` should be a JSON array of payloads. Its other columns identify
the message and are passed through. All transformations operate within a single message row. Large
expressions are cached because building one takes hundreds of JVM calls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from wearily.catalog import (
    ACTIVITY_FEEDS,
    HEART,
    WORD_BOUNDARY_PATTERN,
    PROFILE,
    SLEEP,
    SLEEP_MEASURES,
)
from wearily.frames import spread, with_computed
from wearily.functions.arrays import bind
from wearily.functions.columns import built_once, alias_columns, named_struct
from wearily.functions.json_pieces import take_apart
from wearily.functions.json_text import (
    OBJECT_SCHEMA,
    allow_duplicate_keys,
    document_value,
    element_texts,
    is_blank,
    is_present,
    is_json_array,
    parse_document,
    string_value,
)
from wearily.functions.parsing import read_day, read_number, read_time

# Raw payload schema. Measures are strings because they may or may not be quoted. Maps preserve
# dynamic keys and keys with null values, and variants preserve the JSON type where it matters.
PAYLOAD_SCHEMA = f"""struct<
    userid: variant,
    {PROFILE}: struct<dateOfBirth: variant, gender: variant, weight: string, height: string>,
    {", ".join(f"`{feed}`: array<map<string, string>>" for feed in ACTIVITY_FEEDS)},
    {HEART}: array<struct<
        `activities-heart`: array<struct<dateTime: string, value: map<string, string>>>,
        `activities-heart-intraday`: struct<dataset: array<struct<time: variant, value: string>>>>>,
    {SLEEP}: array<map<string, variant>>>"""

_USERID_SCHEMA = "struct<userid: variant>"
_INTEGER = r"\A-?[0-9]++\z"


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose body is not a JSON array, with a ``reason`` column."""
    validated = _parse_bodies(messages).select(
        *messages.columns, _malformed_reason().alias("reason")
    )
    return validated.where(F.col("reason").isNotNull())


def split_messages(
    messages: DataFrame, with_text: bool = False, schema: str = PAYLOAD_SCHEMA
) -> DataFrame:
    """Explode each body into one row per element, with user_pos and ``payload``.

    ``payload`` is null if the element is not an object. A message without elements keeps one
    placeholder row with a null user_pos, so downstream steps can find it without reparsing the
    bodies. If the body is not a JSON array, that row has a ``reason`` and retains the body. When a
    body cannot be parsed as a whole, it is split and each element is parsed separately, so one bad
    payload never causes the others to be dropped.

    ``userid_token`` holds the raw userid when it is a number that would lose precision in parsing.
    ``with_text`` adds each element's ``payload_text`` and a ``readable_text`` for reparsing.
    """
    reason = _malformed_reason()
    validated = _parse_bodies(messages).withColumns(
        {"reason": reason, "unanswered": F.when(reason.isNotNull(), F.col("body"))}
    )
    exploded = validated.select(
        *(
            F.col("unanswered" if name == "body" else name).alias(name)
            for name in messages.columns
        ),
        "reason",
        F.posexplode_outer(_parse_elements(schema, with_text)).alias(
            "user_pos", "element"
        ),
    )
    return exploded.select("*", "element.*").drop("element")


def drop_empty_messages(df: DataFrame) -> DataFrame:
    """Drop the placeholder rows and the reason and body columns from ``split_messages`` output."""
    return df.where(F.col("user_pos").isNotNull()).drop("reason", "body")


def extract_payload_userids(messages: DataFrame) -> DataFrame:
    """Run ``split_messages``, extracting only each payload's userid and dropping the body."""
    payloads = split_messages(messages, schema=_USERID_SCHEMA)
    with_userid = payloads.withColumn("userid", _decoded_columns()["userid"])
    return with_userid.drop("body", "payload", "userid_token")


def decode_messages(messages: DataFrame, with_text: bool = False) -> DataFrame:
    """Run ``split_messages`` and decode each payload into typed columns.

    Adds userid, userid_json (the form to echo in replies), profile, activity (samples by metric),
    heart and sleep. A feed that is not an array is null. Records retain their raw text so that
    missing, null and unparseable values can be distinguished.
    """
    return split_messages(messages, with_text).withColumns(_decoded_columns())


def sleep_measure(log: Column, path: Sequence[str], data_type: DataType) -> Column:
    """Extract the value at ``path`` from a decoded sleep log. Values that fail to cast are null."""
    if isinstance(data_type, StructType):
        fields = {
            f.name: sleep_measure(log, (*path, f.name), f.dataType) for f in data_type
        }
        return F.struct(*alias_columns(fields))
    field = log["fields"][path[0]]
    subpath = "$" + "".join(f'["{segment}"]' for segment in path[1:])
    if isinstance(data_type, NumericType):
        return bind(F.try_variant_get(field, subpath, "string"), read_number).try_cast(
            data_type
        )
    return F.try_variant_get(field, subpath, "variant").try_cast(data_type)


def sleep_field(log: Column, field: str) -> Column:
    """Extract the number from a decoded sleep log whose flattened path equals ``field``."""

    def find_matches(fields: Column, path: Column) -> Column:
        def match_entry(entry: Column) -> Column:
            prefix = F.concat(_flat_name(entry["key"]), F.lit("_"))
            rest = F.substr(path, F.length(prefix) + 1)
            return F.when(
                path.startswith(prefix), named_struct(rest=rest, value=entry["value"])
            )

        return F.filter(F.transform(F.map_entries(fields), match_entry), F.isnotnull)

    def descend(node: Column) -> Column:
        matches = F.coalesce(
            find_matches(node["value"].try_cast(OBJECT_SCHEMA), node["rest"]), F.array()
        )
        return F.when(node["rest"] == "", F.array(node)).otherwise(matches)

    matched_nodes = F.aggregate(
        F.sequence(F.lit(0), F.lit(field.count("_"))),
        find_matches(log["fields"], F.lit(f"{field}_")),
        lambda nodes, _: F.flatten(F.transform(nodes, descend)),
    )
    return read_number(F.get(matched_nodes, 0)["value"].try_cast("string"))


def resolve_value_key(metric: str, field: str) -> Column:
    """Return the value key ending in ``field`` if the payload's feed has multiple value keys.

    If several keys match, use the one whose first occurrence is latest. This requires the
    payload's ``readable_text`` because parsing does not preserve key order.
    """
    (feed,) = (key for key, name in ACTIVITY_FEEDS.items() if name == metric)
    sample_texts = F.from_json("readable_text", f"`{feed}` array<string>")[feed]
    ordered_keys = F.flatten(
        F.array_compact(F.transform(sample_texts, F.json_object_keys))
    )

    def select_key(keys: Column) -> Column:
        matches = F.filter(keys, lambda key: F.substring_index(key, ".", -1) == field)
        ordered = F.when(F.size(matches) > 1, F.array_intersect(ordered_keys, matches))
        return F.when(
            F.size(keys) > 1, F.try_element_at(F.coalesce(ordered, matches), F.lit(-1))
        )

    samples = F.col("activity")[metric]
    return bind(
        F.array_distinct(F.flatten(F.transform(samples, value_keys))), select_key
    )


def heart_sample_times(raw_entry: Column) -> Column:
    """Return the ``time`` of each sample in a raw heart entry."""
    return _heart_samples(raw_entry)["time"].try_cast("array<string>")


def value_keys(sample: Column) -> Column:
    """Return a decoded activity sample's keys starting with ``value``, including null-valued ones."""
    keys = F.coalesce(F.map_keys(sample["fields"]), F.array())
    return F.filter(keys, lambda key: key.startswith("value"))


def may_have_extra_value_keys(body: Column) -> Column:
    """Build a cheap prefilter that matches any body with a key like ``value.km``, even if escaped."""
    return body.rlike('"value[^"]') | body.rlike(r"\\u00[67]")


def build_payload_table(
    messages: DataFrame,
    message_key: Sequence[str],
    sleep_schema: StructType = SLEEP_MEASURES,
) -> DataFrame:
    """Build one typed record per payload, including feeds, using types all Parquet readers support.

    ``sleep_schema`` declares the measures to extract from each sleep log.
    """

    def typed_sample(sample: Column) -> Column:
        extra_keys = F.array_remove(value_keys(sample), "value")
        extra_values = F.transform(
            extra_keys, lambda key: read_number(sample["fields"][key])
        )
        extra_map = F.when(
            F.array_size(extra_keys) > 0, F.map_from_arrays(extra_keys, extra_values)
        )
        return named_struct(
            ts=sample["ts"], value=sample["value"], more_values=extra_map
        )

    def typed_entry(entry: Column, raw_entry: Column) -> Column:
        times = heart_sample_times(raw_entry)
        samples = F.zip_with(
            times, entry["bpm"], lambda time, bpm: named_struct(clock=time, bpm=bpm)
        )
        return named_struct(
            day=entry["day"], resting_heart_rate=entry["resting"], samples=samples
        )

    def typed_log(log: Column) -> Column:
        measures = sleep_measure(log, (), sleep_schema)
        return named_struct(day=log["day"], is_main=log["is_main"], measures=measures)

    return drop_empty_messages(decode_messages(messages)).select(
        *message_key,
        "user_pos",
        "userid",
        "profile.*",
        F.aggregate(
            F.map_values("activity"),
            F.lit(0),
            lambda total, samples: total + F.coalesce(F.array_size(samples), F.lit(0)),
        ).alias("n_activity_samples"),
        F.array_size("heart").alias("n_heart_entries"),
        F.array_size("sleep").alias("n_sleep_logs"),
        F.transform_values("activity", lambda _, s: F.transform(s, typed_sample)).alias(
            "activity"
        ),
        F.zip_with("heart", F.col("payload")[HEART], typed_entry).alias("heart"),
        F.transform("sleep", typed_log).alias("sleep"),
    )


def _flat_name(key: Column) -> Column:
    return F.lower(F.regexp_replace(key, f"(?U){WORD_BOUNDARY_PATTERN}", "_"))


def _parse_bodies(messages: DataFrame) -> DataFrame:
    """Parse each body into ``document``, computing the fallback ``parts`` only where needed."""
    allow_duplicate_keys(messages.sparkSession)
    parsed = spread(messages).withColumn("document", parse_document(F.col("body")))
    return with_computed(parsed, parts=_fallback_parts())


@built_once
def _fallback_parts() -> Column:
    def may_lose_precision(element: Column) -> Column:
        return F.schema_of_variant(element["userid"]).rlike("^(DECIMAL|DOUBLE)")

    def compact_part(part: Column) -> Column:
        return named_struct(
            text=part["text"],
            readable=F.nullif(part["readable"], part["text"]),
            userid_token=document_value(
                parse_document(part["quoted"]), "string", ".userid"
            ),
        )

    document = F.col("document")
    userids = document_value(document, f"array<{_USERID_SCHEMA}>")
    needs_fallback = document.isNull() | F.exists(userids, may_lose_precision)
    return F.when(needs_fallback, F.transform(take_apart(F.col("body")), compact_part))


@built_once
def _malformed_reason() -> Column:
    body = F.col("body")
    parse_error = F.when(is_blank(body), "empty").otherwise("malformed")
    return F.when(F.isnull("document") & F.isnull("parts"), parse_error).when(
        ~is_json_array(body), "not_array"
    )


@built_once
def _parse_elements(schema: str, with_text: bool) -> Column:
    def build_element(
        payload: Column, userid_token: Column, text: Column, readable: Column
    ) -> Column:
        text_fields = (
            {"payload_text": text, "readable_text": readable} if with_text else {}
        )
        return named_struct(payload=payload, userid_token=userid_token, **text_fields)

    def from_part(part: Column) -> Column:
        readable = F.coalesce(part["readable"], part["text"])
        payload = document_value(parse_document(readable), schema)
        return build_element(payload, part["userid_token"], part["text"], readable)

    def from_document(payload: Column, text: Column) -> Column:
        text = F.coalesce(text, F.lit("null"))
        return build_element(payload, F.lit(None).cast("string"), text, text)

    payloads = document_value(F.col("document"), f"array<{schema}>")
    texts = element_texts(F.col("body")) if with_text else F.array()
    return F.coalesce(
        F.transform("parts", from_part), F.zip_with(payloads, texts, from_document)
    )


@built_once
def _decoded_columns() -> dict[str, Column]:
    payload = F.col("payload")
    token = F.col("userid_token")
    is_exact = F.schema_of_variant(payload["userid"]).isin("STRING", "BIGINT")
    userid = F.when(is_exact, payload["userid"])
    integer_token = F.when(token.rlike(_INTEGER), token)
    feeds = F.map_from_arrays(
        F.lit(list(ACTIVITY_FEEDS.values())),
        F.array(*(payload[feed] for feed in ACTIVITY_FEEDS)),
    )
    return {
        "userid": F.coalesce(userid.try_cast("string"), integer_token),
        "userid_json": F.coalesce(F.to_json(userid), integer_token),
        "profile": _decode_profile(payload[PROFILE]),
        "activity": F.transform_values(
            feeds, lambda _, feed: F.transform(feed, _decode_sample)
        ),
        "heart": F.transform(payload[HEART], _decode_heart_entry),
        "sleep": F.transform(payload[SLEEP], _decode_sleep_log),
    }


def _decode_profile(user: Column) -> Column:
    return named_struct(
        date_of_birth=string_value(user["dateOfBirth"]),
        gender=F.when(is_present(user["gender"]), F.to_json(user["gender"])),
        weight=read_number(user["weight"]),
        height=read_number(user["height"]),
    )


def _decode_sample(fields: Column) -> Column:
    return named_struct(
        ts=read_time(fields["dateTime"]),
        value=read_number(fields["value"]),
        fields=fields,
    )


def _decode_heart_entry(entry: Column) -> Column:
    summaries = entry["activities-heart"]
    samples = _heart_samples(entry)
    summary = F.get(summaries, 0)
    has_resting_key = F.map_contains_key(summary["value"], "restingHeartRate")
    resting_text = summary["value"]["restingHeartRate"]
    return named_struct(
        day=read_day(summary["dateTime"]),
        resting=read_number(resting_text),
        bpm=F.transform(samples["value"], read_number),
        resting_sent=F.coalesce(has_resting_key, F.lit(False)),
        has_times=F.exists(samples, lambda sample: is_present(sample["time"])),
        n_summaries=F.array_size(summaries),
        day_text=summary["dateTime"],
        resting_text=resting_text,
        bpm_texts=samples["value"],
    )


def _heart_samples(entry: Column) -> Column:
    return entry["activities-heart-intraday"]["dataset"]


def _decode_sleep_log(fields: Column) -> Column:
    flag = fields["isMainSleep"]
    is_true = (flag.try_cast("string") == "true") & (
        F.schema_of_variant(flag) == "BOOLEAN"
    )
    return named_struct(
        day=read_day(fields["dateOfSleep"].try_cast("string")),
        is_main=F.coalesce(is_true, F.lit(False)),
        fields=fields,
    )
