"""Line-level deduplication that finds repeated runs of lines with a suffix array over line ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.frames import with_computed
from wearily.llm.ordering import with_ordinals, with_prefix_sums
from wearily.llm.suffix_array import SUFFIX_ID, rank_suffixes, build_suffix_array
from wearily.llm.tables import document_key, key_documents, stored

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def dedup_lines(docs: DataFrame, min_lines: int = 3, min_chars: int = 50) -> DataFrame:
    """Remove runs of lines from each ``text`` if an identical run starts earlier in the corpus.

    Lines are split on ``\\n`` and matched exactly by a 128-bit hash. A run qualifies if it has at
    least ``min_lines`` lines or ``min_chars`` characters, so short lines that repeat by chance are
    kept. Occurrences are ordered by ``doc_id`` and then by position, and the first occurrence of a
    line is always kept. Blank lines don't break a run and are removed only when they fall between
    two removed lines.

    Unique lines can't be part of a duplicate run, so they only delimit the segments whose suffixes
    are sorted. Each suffix array interval with a long enough common prefix is a maximal repeat with
    all its occurrences. The texts are shuffled once, for the join with the lines to delete.

    Returns every row, with the zero-based numbers of the removed lines in ``removed_lines``. Null
    and empty texts are unchanged, a text with all its lines removed becomes empty, and long texts
    are not truncated. Null ids sort last, and texts with the same id are ordered by hash. Rows with
    the same id and text are treated as one document and get the same result. Empty input produces
    empty output. Other columns are preserved, but an existing ``removed_lines`` is overwritten.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    doc_lines = docs.select(
        document_key().alias("key"), _line_ids(F.col("text")).alias("lines")
    )
    doc_lines = stored(
        doc_lines.withColumn("row", F.monotonically_increasing_id()), "line-ids"
    )
    distinct_docs = doc_lines.groupBy("key").agg(F.min("row").alias("row"))
    sequences = with_ordinals(distinct_docs, ["key"]).withColumnRenamed(
        "ordinal", "sequence"
    )
    suffixes = rank_suffixes(
        _find_duplicate_lines(doc_lines, sequences, min_lines, min_chars)
    )
    runs = _find_duplicate_runs(build_suffix_array(suffixes), min_lines)
    deletions = _find_lines_to_delete(suffixes, runs).join(
        sequences.select("sequence", "key"), "sequence"
    )
    deletions = stored(deletions.select("key", "removed"), "deleted-lines")

    joined = key_documents(docs).join(deletions.hint("shuffle_hash"), "key", "left")
    lines = F.when(F.isnotnull("removed"), F.split("row.text", "\n"))
    kept_line_nums = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    text = F.array_join(F.transform(kept_line_nums, lambda i: F.col("lines")[i]), "\n")
    row = (
        F.col("row")
        .withField("text", F.coalesce(text, "row.text"))
        .withField("removed_lines", F.coalesce("removed", F.array().cast("array<int>")))
    )
    return with_computed(with_computed(joined, lines=lines), result=row).select(
        "result.*"
    )


def _line_ids(text: Column) -> Column:
    """Return the hash id, line number and length of each non-blank line."""

    def to_line_struct(line: Column, line_num: Column) -> Column:
        fields = F.struct(
            F.xxhash64(line).alias("id_high"),
            F.xxhash64(F.lit(1), line).alias("id_low"),
            line_num.alias("number"),
            F.length(line).alias("chars"),
        )
        # The comparison decides most lines on their first byte, which short-circuits the regex.
        return F.when((line >= "!") | line.rlike(_NON_WHITESPACE_PATTERN), fields)

    return F.array_compact(F.transform(F.split(text, "\n"), to_line_struct))


def _find_duplicate_lines(
    doc_lines: DataFrame, sequences: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return lines that occur more than once, as symbols in contiguous segments of ``sequences``.

    ``shortest`` is the minimum number of lines for a run starting at that line to qualify.
    """
    line_id_cols = ["id_high", "id_low"]
    lines = doc_lines.select("row", F.posexplode("lines")).select("row", "pos", "col.*")
    duplicate_ids = lines.groupBy(line_id_cols).count().where("count > 1").drop("count")
    symbols = with_ordinals(duplicate_ids, line_id_cols).withColumnRenamed(
        "ordinal", "symbol"
    )

    sequence_window = Window.partitionBy("sequence").orderBy("pos")
    too_short_flags = [
        (
            F.sum("chars").over(sequence_window.rowsBetween(0, num_lines - 1))
            < min_chars
        ).cast("int")
        for num_lines in range(1, min_lines)
    ]
    duplicate_lines = lines.join(symbols, line_id_cols).join(
        sequences.drop("key"), "row"
    )
    segmented = duplicate_lines.withColumns(
        {
            "stretch": F.col("pos") - F.row_number().over(sequence_window),
            "shortest": sum(too_short_flags, F.lit(1)),
        }
    )
    segment_window = Window.partitionBy("sequence", "stretch")
    return segmented.select(
        "sequence",
        "pos",
        "number",
        "symbol",
        "shortest",
        (F.max("pos").over(segment_window) - F.col("pos") + 1).alias("remaining"),
        F.count("*").over(segment_window).alias("stretch_length"),
    )


def _find_duplicate_runs(suffix_array: DataFrame, min_lines: int) -> DataFrame:
    """Return the duplicate ``runs`` (length and first occurrence) that prefix each distinct suffix.

    An LCP (longest common prefix) interval of depth d ends where adjacent suffixes share fewer than
    d lines, and its run is the common prefix of its suffixes. Intervals deeper than ``min_lines``
    add no deletions, because their extra lines are covered by runs that start later.
    """
    depths = range(1, min_lines + 1)
    start_flags = {
        f"opened_{depth}": (F.col("lcp") < depth).cast("long") for depth in depths
    }
    intervals = [
        F.struct(
            F.lit(depth).alias("depth"),
            (F.col(name) + start_flags[name]).alias("interval"),
        )
        for depth, name in zip(depths, start_flags)
    ]
    members = with_prefix_sums(suffix_array, **start_flags).select(
        *SUFFIX_ID, "copies", "first", "lcp", F.inline(F.array(*intervals))
    )
    members = stored(members.where("depth <= remaining"), "interval-members")
    prefix_len = F.when(F.col("lcp") >= F.col("depth"), F.col("lcp")).otherwise(
        F.col("remaining")
    )
    runs = members.groupBy("depth", "interval").agg(
        F.struct(
            F.min(prefix_len).alias("length"), F.min("first").alias("first")
        ).alias("run"),
        F.sum("copies").alias("copies"),
    )
    runs = stored(runs.where("copies > 1").drop("copies"), "repeated-runs")
    by_suffix = members.join(runs, ["depth", "interval"]).groupBy(SUFFIX_ID)
    return stored(by_suffix.agg(F.collect_set("run").alias("runs")), "suffix-runs")


def _find_lines_to_delete(suffixes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return, per sequence, the line numbers covered by later occurrences of duplicate runs."""

    def is_removable(run: Column) -> Column:
        return (run["first"] < F.struct("sequence", "pos")) & (
            run["length"] >= F.col("shortest")
        )

    max_run_len = F.array_max(F.filter("runs", is_removable).getField("length"))
    window = Window.partitionBy("sequence").orderBy("pos")
    covered_lines = (
        suffixes.join(runs, SUFFIX_ID)
        .select(
            "sequence", "pos", "number", (F.col("pos") + max_run_len).alias("copy_end")
        )
        .withColumn("reach", F.max("copy_end").over(window))
        .where("reach > pos")
    )
    is_consecutive = F.lag("pos").over(window) == F.col("pos") - 1
    start_line = F.when(is_consecutive, F.lag("number").over(window) + 1).otherwise(
        F.col("number")
    )
    line_nums = F.flatten(F.collect_list(F.sequence("since", "number")))
    by_sequence = covered_lines.withColumn("since", start_line).groupBy("sequence")
    return by_sequence.agg(F.sort_array(line_nums).alias("removed"))
