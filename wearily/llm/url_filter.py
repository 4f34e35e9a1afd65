"""URL allowlists and blocklists, matched by hashes of host suffixes and path prefixes."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wearily.llm.tables import stored

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"
HASH_PREFIX_BYTES = 4
# Hash table overhead per rule in bytes, excluding the rule text.
_RULE_OVERHEAD = 160


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` for each page's ``url``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``; ASCII letters are
    lowercased. The path follows the host and ends before ``?`` or ``#``. A rule (host, path,
    verdict) matches its host and all subdomains when the URL path starts with the rule path. The
    longest rule takes precedence, with ties broken by the longer host, then by ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is exploded into candidate combinations of host suffix and path prefix. These are
    joined to the rules on a short SHA-256 prefix, and matches are verified against the full
    digest. Rule sets of up to ``max_broadcast_bytes`` are broadcast; larger ones use a sort-merge
    join that splits skewed keys.

    A URL that is null or lacks ``://`` has an empty host and path. The number of candidates per URL
    is bounded by the rules' distinct label counts and path lengths, regardless of URL length.
    Duplicate rows are preserved, and empty input gives empty output. Rules without a host or a
    known verdict are ignored, and a null rule path matches every path. Input columns are preserved,
    except that any named like the four output columns are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    valid_rules = _filter_valid_rules(rules)
    stats = _collect_rule_stats(valid_rules)
    index = _with_hash_prefix(valid_rules, F.col("rule")).select(
        "hash_prefix",
        F.col("digest").alias("rule_digest"),
        F.struct(
            F.length("rule").alias("length"),
            F.length("host").alias("host_length"),
            "verdict",
            "rule",
        ).alias("precedence"),
    )
    index = (
        F.broadcast(index) if stats.size <= max_broadcast_bytes else index.hint("merge")
    )

    parsed_pages = pages.select(
        _lower_ascii(_url_part(1)).alias("host"),
        _url_part(2).alias("path"),
        F.struct("*").alias("row"),
    )
    candidates = (
        parsed_pages.select("host", "path")
        .withColumn("suffix", F.explode(_host_suffixes(stats)))
        .withColumn("prefix", F.explode(_path_prefixes(stats)))
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_matches = (
        _with_hash_prefix(candidates, F.concat("suffix", "prefix"))
        .join(index, "hash_prefix")
        .groupBy("host", "path")
        .agg(F.max(match_precedence).alias("winner"))
    )
    output_row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("winner.rule"))
        .withField("verdict", F.coalesce("winner.verdict", F.lit(default)))
    )
    # Force a shuffle hash join: the matches grow with the pages, and compress so well that Spark
    # would underestimate their size and broadcast them.
    matches = stored(best_matches, "url-matches").hint("shuffle_hash")
    classified_pages = parsed_pages.join(matches, ["host", "path"], "left")
    return classified_pages.select(output_row.alias("row")).select("row.*")


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize the rules, drop invalid ones and add host + path as ``rule``."""
    normalized_rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    valid_rules = normalized_rules.where(
        F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )
    return valid_rules.withColumn("rule", F.concat("host", "path"))


def _collect_rule_stats(rules: DataFrame) -> Row:
    """Collect the rules' estimated size in bytes and their distinct label counts and path lengths.

    The size of the collected sets is bounded by the length of the longest rule.
    """
    length = F.length("path")
    return rules.agg(
        F.zeroifnull(F.sum(F.octet_length("rule") + _RULE_OVERHEAD)).alias("size"),
        F.collect_set(F.regexp_count("host", F.lit(r"\.")) + 1).alias("label_counts"),
        F.collect_set(length).alias("path_lengths"),
        F.collect_set(F.when(~F.col("path").endswith("/"), length)).alias(
            "open_lengths"
        ),
    ).first()


def _int_array_literal(values: list[int]) -> Column:
    return F.lit(sorted(values)).cast("array<int>")


def _host_suffixes(stats: Row) -> Column:
    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -count)

    return F.array_distinct(
        F.transform(_int_array_literal(stats.label_counts), last_labels)
    )


def _path_prefixes(stats: Row) -> Column:
    """Return candidate path prefixes that end at a slash or where a rule ends mid-segment."""
    path = F.col("path")

    def is_candidate_length(length: Column) -> Column:
        ends_at_slash = F.substring(path, length, 1) == "/"
        is_open_ended = F.array_contains(_int_array_literal(stats.open_lengths), length)
        return (length <= F.length(path)) & (ends_at_slash | is_open_ended)

    lengths = F.filter(_int_array_literal(stats.path_lengths), is_candidate_length)
    return F.transform(lengths, lambda length: F.left(path, length))


def _with_hash_prefix(df: DataFrame, expression: Column) -> DataFrame:
    hashed = df.withColumn("digest", F.unhex(F.sha2(expression, 256)))
    return hashed.withColumn("hash_prefix", F.substring("digest", 1, HASH_PREFIX_BYTES))
