"""Copy all personal data tables, excluding the records of inactive wearers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.frames import union_by_name, with_computed
from wearily.functions.dates import timestamp_ntz_literal
from wearily.functions.json_pieces import take_apart
from wearily.operators.payloads import extract_payload_userids
from wearily.sources.folders import Folder, checkpoint_dataframe
from wearily.sources.stored import append_idempotent
from wearily.sources.tables import read_table

# Tables whose records are payloads, mapped to the key column that identifies a message body.
BODY_KEYS = {"topic_messages": "message_id", "message_files": "file_name"}
ROW_TABLES = (
    "activity_samples",
    "heart_days",
    "sleep_logs",
    "wearer_profiles",
    "fatigue_surveys",
)
TABLES = (*BODY_KEYS, *ROW_TABLES)


def erase_inactive_wearers(
    spark: SparkSession, data_dir: str, output: str, cutoff: str
) -> DataFrame:
    """Copy the tables to ``output``, excluding wearers whose last contact was before ``cutoff``.

    The tables in ``data_dir`` are not modified, and no erased record is ever written to ``output``.
    The inactive wearers are saved first, in ``output/departed``, so restarting an interrupted run
    completes the same erasure. Bodies that are not JSON arrays are copied unchanged and listed in
    ``output/not_checked``.

    Returns a row per table_name and userid with last_contact and the counts n_before and n_after.
    """
    _pin_cutoff(Folder(spark, output), cutoff)
    records = {name: _read_user_records(spark, data_dir, name) for name in TABLES}
    records |= {name: checkpoint_dataframe(records[name]) for name in BODY_KEYS}
    counts_before = checkpoint_dataframe(_count_records_by_user(records, "n_before"))
    last_contacts = counts_before.groupBy("userid").agg(
        F.max("received_at").alias("last_contact")
    )
    inactive_users = last_contacts.where(
        F.col("last_contact") < timestamp_ntz_literal(cutoff)
    ).select("userid")
    users_to_erase = append_idempotent(inactive_users, output, "departed")

    for name in ROW_TABLES:
        table = read_table(spark, data_dir, name)
        retained = table.join(users_to_erase, "userid", "left_anti").select(
            table.columns
        )
        append_idempotent(retained, output, f"{name}.parquet")
    for name, key in BODY_KEYS.items():
        payloads_to_erase = records[name].join(users_to_erase, "userid", "left_semi")
        retained = _without_payloads(
            read_table(spark, data_dir, name), payloads_to_erase, key
        )
        append_idempotent(retained, output, f"{name}.parquet")
    bodies = union_by_name(
        records[name].withColumn("table_name", F.lit(name)) for name in BODY_KEYS
    )
    unchecked = bodies.dropna(subset="reason").select(
        "table_name", *BODY_KEYS.values(), "reason"
    )
    append_idempotent(unchecked, output, "not_checked")

    counts_after = _count_records_by_user(
        {name: _read_user_records(spark, output, name) for name in TABLES}, "n_after"
    )
    report = counts_before.join(counts_after, ["table_name", "userid"], "left").join(
        last_contacts, "userid"
    )
    n_after = F.zeroifnull("n_after").alias("n_after")
    return report.select("table_name", "userid", "last_contact", "n_before", n_after)


def _pin_cutoff(output: Folder, cutoff: str) -> None:
    if not output.exists("_cutoff"):
        if any(not name.startswith("_cutoff") for name in output.names()):
            raise ValueError(
                f"{output.path} is not empty, and might keep erased records"
            )
        output.write_text("_cutoff", cutoff)
    if output.read_text("_cutoff") != cutoff:
        raise ValueError(
            f"{output.path} was begun with another cutoff; give a new folder"
        )


def _read_user_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = read_table(spark, data_dir, name)
    return extract_payload_userids(table) if name in BODY_KEYS else table


def _count_records_by_user(records: dict[str, DataFrame], count: str) -> DataFrame:
    """Return the record count and latest received_at, if any, per table_name and userid."""
    user_records = union_by_name(
        df.select(
            F.lit(name).alias("table_name"), "userid", *{"received_at"} & {*df.columns}
        )
        for name, df in records.items()
    )
    by_user = user_records.dropna(subset="userid").groupBy("table_name", "userid")
    return by_user.agg(
        F.count("*").alias(count), F.max("received_at").alias("received_at")
    )


def _without_payloads(
    messages: DataFrame, payloads_to_erase: DataFrame, key: str
) -> DataFrame:
    """Remove payloads, rebuilding only the affected bodies from their remaining payloads' text."""
    erased_positions = payloads_to_erase.groupBy(key).agg(
        F.collect_list("user_pos").alias("lost")
    )
    joined = messages.join(erased_positions.hint("shuffle_hash"), key, "left")
    texts = F.when(F.isnotnull("lost"), take_apart(F.col("body"))["text"])
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("texts") - 1), "lost"
    )
    retained_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("texts")[position]), ","
    )
    body = F.coalesce(F.concat(F.lit("["), retained_text, F.lit("]")), "body")
    return (
        with_computed(joined, texts=texts)
        .withColumn("body", body)
        .select(messages.columns)
    )
