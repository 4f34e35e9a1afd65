"""Traverse schemaless JSON with arbitrary keys and nesting depth.

Each parsed payload is expanded breadth-first within its row until no objects or arrays remain.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.catalog import SLEEP
from wearily.functions.arrays import bind
from wearily.functions.columns import built_once, named_struct
from wearily.functions.json_text import OBJECT_SCHEMA, PARSER_DEPTH, json_kind
from wearily.operators.payloads import split_messages
from wearily.operators.validation import accepted_payloads

# F.aggregate can't exit early and copies its state on every iteration. A short first pass handles
# typical payloads, and a second pass covers the maximum parser depth.
_LEVELS_PER_PASS = [7, PARSER_DEPTH]
# Collecting a key's values scans every object, so only group by key when there are few distinct keys.
_MAX_SHARED_KEYS = 32


def extract_sleep_level_leaves(messages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per leaf under ``levels`` for each dated main sleep in accepted payloads.

    A leaf is any non-object value, so arrays are not expanded. Rows contain key, log_pos, day, the
    dotted path, the leaf's kind and its value in the column for that kind. An array's JSON is
    extracted from the payload text because parsing doesn't preserve key order.
    """
    log_texts = F.from_json("readable_text", f"{SLEEP} array<string>")[SLEEP]
    pairs = F.arrays_zip(F.col("sleep").alias("log"), log_texts.alias("text"))
    logs = accepted_payloads(messages, with_text=True).select(
        *key, F.posexplode(pairs).alias("log_pos", "pair")
    )
    main_sleeps = logs.where(
        F.col("pair.log.is_main") & F.col("pair.log.day").isNotNull()
    )
    return main_sleeps.select(
        *key, "log_pos", "pair.log.day", F.inline(_level_leaves())
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return counts and first/last seen times for every path and JSON type in the payloads.

    ``[]`` in a path denotes the elements of an array.
    """
    payloads = split_messages(
        messages.select("received_at", "body"), schema=OBJECT_SCHEMA
    )
    fields = payloads.select("received_at", F.inline(_field_counts_and_presence()))
    field_stats = fields.groupBy("field").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_payloads").alias("n_payloads"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    kind, path = (F.split("field", " ", 2)[part] for part in (0, 1))
    return field_stats.select(
        path.alias("path"), kind.alias("kind"), *field_stats.columns[1:]
    )


def _traverse_tree(
    roots: Column,
    get_children: Callable[[Column], Column],
    visit: Callable[[Column], Column],
) -> Column:
    """Traverse breadth-first from ``roots``, concatenating the ``visit`` results for each level."""

    def expand_level(state: Column, _: Column) -> Column:
        containers = F.filter(
            state["level"], lambda node: node["kind"].isin("object", "array")
        )
        return named_struct(
            level=F.flatten(F.transform(containers, get_children)),
            found=F.concat(state["found"], visit(state["level"])),
        )

    def run_pass(state: Column, n_levels: Column) -> Column:
        next_state = F.aggregate(F.sequence(F.lit(1), n_levels), state, expand_level)
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    initial_state = bind(
        roots,
        lambda level: named_struct(level=level, found=visit(F.slice(level, 1, 0))),
    )
    return F.aggregate(F.lit(_LEVELS_PER_PASS), initial_state, run_pass)["found"]


@built_once
def _field_counts_and_presence() -> Column:
    """Return a payload's value counts by kind and path, plus one presence marker for each pair.

    Values with the same path and kind are traversed as a single node, so a feed's paths are built
    and emitted once regardless of its sample count.
    """

    def build_nodes(path: Column, values: Column) -> Column:
        def group_by_kind(kinds: Column) -> Column:
            def build_node(kind: Column) -> Column:
                matching_values = F.filter(values, lambda _, i: kinds[i] == kind)
                return named_struct(path=path, kind=kind, values=matching_values)

            return F.transform(F.array_distinct(kinds), build_node)

        return bind(F.transform(values, json_kind), group_by_kind)

    def build_member_nodes(objects: Column, prefix: Column) -> Column:
        members = bind(objects, _values_by_key)
        return F.flatten(
            F.transform(
                members, lambda m: build_nodes(F.concat(prefix, m.key), m.values)
            )
        )

    def get_children(parent: Column) -> Column:
        path, values = parent["path"], parent["values"]
        member_nodes = build_member_nodes(
            values.try_cast(f"array<{OBJECT_SCHEMA}>"), F.concat(path, F.lit("."))
        )
        items = F.flatten(values.try_cast("array<array<variant>>"))
        element_nodes = bind(
            items, lambda elements: build_nodes(F.concat(path, F.lit("[]")), elements)
        )
        return F.when(parent["kind"] == "object", member_nodes).otherwise(element_nodes)

    def count_values(node: Column) -> Column:
        field = F.concat(node["kind"], F.lit(" "), node["path"])
        return named_struct(
            field=field, n_values=F.size(node["values"]), n_payloads=F.lit(0)
        )

    def mark_present(field: Column) -> Column:
        return named_struct(field=field, n_values=F.lit(0), n_payloads=F.lit(1))

    roots = build_member_nodes(F.array("payload"), F.lit(""))
    counts = _traverse_tree(
        roots, get_children, lambda level: F.transform(level, count_values)
    )
    return bind(
        counts,
        lambda c: F.concat(c, F.transform(F.array_distinct(c["field"]), mark_present)),
    )


def _values_by_key(objects: Column) -> Column:
    """Return the members of ``objects`` as structs of ``key`` and ``values``. Keys may repeat."""

    def collect_values(key: Column) -> Column:
        return named_struct(
            key=key, values=F.array_compact(F.transform(objects, lambda o: o[key]))
        )

    def wrap_member(member: Column) -> Column:
        return named_struct(key=member["key"], values=F.array(member["value"]))

    def build_members(keys: Column) -> Column:
        ungrouped = F.transform(
            F.flatten(F.transform(objects, F.map_entries)), wrap_member
        )
        grouped = F.transform(keys, collect_values)
        return F.when(F.size(keys) <= _MAX_SHARED_KEYS, grouped).otherwise(ungrouped)

    return bind(
        F.array_distinct(F.flatten(F.transform(objects, F.map_keys))), build_members
    )


@built_once
def _level_leaves() -> Column:
    def build_node(keys: Column, value: Column) -> Column:
        return named_struct(keys=keys, kind=json_kind(value), value=value)

    def get_children(parent: Column) -> Column:
        members = F.coalesce(
            F.map_entries(parent["value"].try_cast(OBJECT_SCHEMA)), F.array()
        )
        return F.transform(
            members,
            lambda m: build_node(F.array_append(parent["keys"], m.key), m.value),
        )

    def extract_member_text(text: Column, key: Column) -> Column:
        members = F.map_entries(F.from_json(text, "map<string, string>"))
        return F.try_element_at(F.filter(members, lambda m: m.key == key), F.lit(-1))[
            "value"
        ]

    def build_leaf(node: Column) -> Column:
        kind, value = node["kind"], node["value"]
        return named_struct(
            path=F.array_join(node["keys"], "."),
            kind=kind,
            number_value=F.when(kind == "number", value.try_cast("double")),
            text_value=F.when(kind.isin("string", "boolean"), value.try_cast("string")),
            n_items=F.array_size(value.try_cast("array<boolean>")),
            json_value=F.when(
                kind == "array",
                F.aggregate(node["keys"], F.col("pair.text"), extract_member_text),
            ),
        )

    def extract_leaves(level: Column) -> Column:
        return F.transform(
            F.filter(level, lambda node: node["kind"] != "object"), build_leaf
        )

    root = named_struct(
        keys=F.lit(["levels"]), value=F.col("pair.log.fields")["levels"]
    )
    return _traverse_tree(bind(root, get_children), get_children, extract_leaves)
