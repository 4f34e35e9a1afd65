"""Test PII spans against reference regexes. All addresses, numbers and credentials are fake."""

import hashlib
import random
import re

from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    write_data_dir,
    load_sample_texts,
    with_conflicting_columns,
)
from wearily.llm import queries
from wearily.llm.pii import find_pii, mask_pii

CARD = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit << (i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_base_spans(row, text):
    matches = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RECOGNIZERS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    spans = [span for *_, span in matches]
    assert [
        span
        for span in row["spans"].split(",")
        if span.split(":")[0] in REFERENCE_RECOGNIZERS
    ] == spans
    assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    for kind in REFERENCE_RECOGNIZERS:
        assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_random_texts_match_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"@.-+ _(é😀\n", "a", "1", "25", "256", "0" * 12]
    fragments += [CARD, "a@b.c", "1.2.3.4", "+1 555 010 9999"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[:6]
    input_dir = write_data_dir(tmp_path, documents=documents(spark, texts))
    rows = collect_dicts(queries.personal_data_spans(spark, input_dir))
    assert len(rows) == len(texts)
    for row in rows:
        assert_base_spans(row, texts[row["doc_id"]])


def test_sample_data_matches_reference(spark, data_dir):
    texts = load_sample_texts(spark, data_dir)
    for row in collect_dicts(queries.personal_data_spans(spark, data_dir)):
        assert_base_spans(row, texts.pop(row["doc_id"]))
    assert not texts


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432": [],
        "routing 123456780": [("routing", 0.55)],
        "routing 123456781": [],
        "number 123456780": [],
        "it is 123-45-6789": [("ssn", 0.5)],
        "order 123-45-6789": [],
        "SSN 666-45-6789": [],
        "Call (555) 010-9999": [("local_phone", 0.65)],
        "recall (555) 010-9999": [],
        "version 1.2.3.4": [("ip", 0.25)],
        f"{CARD} is my card": [("card", 1.0)],
        f"+1 (555) 010-9999 {CARD.replace(' ', '')}": [
            ("telephone", 0.6),
            ("payment_card", 0.6),
        ],
        'password = "abcd1234efgh"': [("secret", 0.55)],
        "size=abcd1234efgh": [],
        f"AKIA{'X' * 16}": [("access_key", 0.8)],
    }
    rows = collect_dicts(find_pii(documents(spark, list(expected))))
    assert {
        r["text"]: [(s["kind"], s["score"]) for s in r["spans"]] for r in rows
    } == expected


def test_masking_preserves_rows_columns_and_non_pii_text(spark):
    texts = [None, "", "plain", "😀 a@b.c\ufeff é 1.2.3.4", f"x1.2.3.4@b.c, {CARD}!"]
    docs = with_conflicting_columns(
        documents(spark, texts, [(2, "plain"), (None, "a@b.c")]), "spans", "row"
    )
    masked_df = mask_pii(docs)
    assert masked_df.columns == docs.columns
    assert collect_sorted_tuples(masked_df, "doc_id", "text", "spans") == [
        (None, "[EMAIL]", "clash"),
        (0, None, "clash"),
        (1, "", "clash"),
        (2, "plain", "clash"),
        (2, "plain", "clash"),
        (3, "😀 [EMAIL]\ufeff é [IP]", "clash"),
        (4, "[EMAIL], [CARD]!", "clash"),
    ]
    assert collect_dicts(mask_pii(docs.limit(0))) == []


def test_handles_long_runs_and_many_spans(spark):
    runs = ["7" * 300_000, "1 " * 150_000, "x" * 300_000 + " @", "+1" + " " * 300_000]
    texts = [*runs, "a@b" + ".c" * 150_000, "é a@b.c 1.2.3.4 " * 20_000]
    masked_texts = [
        text for _, text in collect_sorted_tuples(mask_pii(documents(spark, texts)))
    ]
    assert masked_texts == [*runs, "[EMAIL]", "é [EMAIL] [IP] " * 20_000]
