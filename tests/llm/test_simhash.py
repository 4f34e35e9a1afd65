"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from wearily.llm import queries
from wearily.llm.components import find_component_roots
from wearily.llm.hamming import find_hamming_edges
from wearily.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(fingerprints, max_distance):
    """Map each key to the smallest key in its connected component.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    """
    root_by_key = {}
    for root in sorted(fingerprints):
        queue = [] if root in root_by_key else [root]
        for key in queue:
            for candidate, fingerprint in fingerprints.items():
                if (
                    candidate not in root_by_key
                    and (fingerprint ^ fingerprints[key]).bit_count() <= max_distance
                ):
                    root_by_key[candidate] = root
                    queue.append(candidate)
    return root_by_key


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "distance, max_variants", [(4, 10**6), (4, 100_000), (3, 10**6), (1, 1)]
)
def test_hamming_edge_components_match_reference(spark, distance, max_variants):
    rng = random.Random(distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = {flip_bits(2**64 - 1, rng.randint(0, 4)) for _ in range(200)} | {
        0,
        1 << 63,
    }
    for _ in range(60):
        value = rng.getrandbits(64)
        fingerprints.update(
            value := flip_bits(value, rng.randint(1, distance + 1)) for _ in range(6)
        )
    fingerprints_df = make_df(
        spark,
        [(to_signed_int64(value),) for value in fingerprints],
        "fingerprint bigint",
    )
    roots_df = find_component_roots(
        find_hamming_edges(fingerprints_df, distance, max_variants)
    )
    expected = reference_components(
        {to_signed_int64(value): value for value in fingerprints}, distance
    )
    assert dict(collect_sorted_tuples(roots_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_finds_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(900, 950)),
        (501, 500),
        (500, 501),
    ]
    edges_df = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "high bigint, low bigint"
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(901, 950), 999], 900
    )
    assert dict(collect_sorted_tuples(find_component_roots(edges_df))) == expected | {
        501: 500
    }


def test_sample_components_match_reference(spark, data_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in load_sample_texts(spark, data_dir).items()
    }
    groups = reference_components(fingerprints, 4)
    assert collect_sorted_tuples(queries.simhash_components(spark, data_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 70_000), "two words"]
    extra_rows = [(3, "one"), (3, "another"), (None, "ONE"), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, texts, extra_rows), "fingerprint", "root", "key", "copy"
    )
    rows = collect_sorted_tuples(find_near_duplicate_groups(docs))
    expected_groups = [0, 0, 0, 3, 4, 5, 6, 7, 8, 4, 3, 3, 3, None]
    assert sorted(rows, key=repr) == sorted(
        (
            (doc_id, to_signed_int64(reference_fingerprint(text)), group)
            for (doc_id, text), group in zip(
                [*enumerate(texts), *extra_rows], expected_groups
            )
        ),
        key=repr,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 0, 3, 3, 4, 5, 6, 7, 8]


def test_empty_corpus_returns_no_groups(spark):
    assert collect_dicts(find_near_duplicate_groups(documents(spark, []))) == []
