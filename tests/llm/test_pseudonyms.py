"""Tests that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from tests.building import values
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
)
from tillstar.llm import queries
from tillstar.llm.pseudonyms import pseudonymise, depseudonymise
from tillstar.llm.tables import read_corpus_table

SECRET_KEY = "a key made up for the test"

PII_SAMPLES = {
    "Ann.Lee+7@mail2.example.com": "email",
    "4111111111111111": "card",
    "5555-5555-5555-4444": "card",
    "3782 822463 10005": "card",
    "4222222222222": "card",
    "8100000000000002": "card",
    "9792 0000 0000 0003": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (415) 555-0132": "phone",
    "415.555.0199": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.77": "ip",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "07/04/2021": "date",
    "25/12/2020": "date",
}


def replaced(spark, texts, key: str = SECRET_KEY) -> list[str]:
    return values(pseudonymise(make_documents(spark, enumerate(texts)), key), "text")


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_every_pii_type_is_replaced_preserves_format_and_round_trips(spark):
    texts = [f"é 🙂 ({value}), and more." for value in PII_SAMPLES]
    pseudonymised_df = pseudonymise(make_documents(spark, enumerate(texts)), SECRET_KEY)
    for (text, kinds), original, kind in zip(
        values(pseudonymised_df, "text", "replaced_kinds"),
        texts,
        PII_SAMPLES.values(),
        strict=True,
    ):
        assert text != original and shape(text) == shape(original) and kinds == [kind]
    assert values(depseudonymise(pseudonymised_df, SECRET_KEY), "text") == texts


def test_candidates_that_fail_validation_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "666-12-3456",
        "v2.0.1",
    ]
    texts += [
        "DE88 3704 0044 0532 0130 00",
        "x4111111111111111",
        "0.4111111111111111",
        "a@b",
        "+1",
    ]
    assert replaced(spark, texts) == texts


def test_timestamps_and_isbns_that_pass_luhn_are_unchanged(spark):
    bases = (1700000000000, 1700000000000000, 9780000000000)
    numbers = list(
        filter(passes_luhn, (str(base + n) for base in bases for n in range(10)))
    )
    assert len(numbers) == 3 and replaced(spark, numbers) == numbers


def test_pseudonyms_are_valid_and_never_collide(spark):
    cards = [
        n for n in map(str, range(4000000000000000, 4000000000003000)) if passes_luhn(n)
    ]
    ips = [f"10.0.{n // 256}.{n % 256}" for n in range(500)]
    dates = [str(date(2023, 12, 1) + timedelta(n)) for n in range(200)]
    groups = [
        text.split() for text in replaced(spark, map(" ".join, (cards, ips, dates)))
    ]
    validators = passes_luhn, ip_address, date.fromisoformat
    for group, originals, is_valid in zip(
        groups, (cards, ips, dates), validators, strict=True
    ):
        assert len(set(group)) == len(originals)
        assert all(map(is_valid, group))


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    numbers = [
        "4111111111111111",
        "x 4111 1111 1111 1111",
        "(415) 555-0132",
        "+14155550132",
    ]
    card, spaced_card, phone, e164_phone = (
        re.sub(r"\D", "", text) for text in replaced(spark, numbers)
    )
    assert card == spaced_card and "1" + phone == e164_phone
    assert (
        len(
            {
                text.lower()
                for text in replaced(spark, ["ann@mail.test", "Ann@MAIL.test"])
            }
        )
        == 1
    )
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d %B %Y",
        "%B %d, %Y",
    ]
    dates = replaced(spark, [date(1990, 3, 17).strftime(fmt) for fmt in date_formats])
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1
    assert replaced(spark, numbers[:1], "another made-up key") != [card]


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    rows = make_edge_case_rows()
    pseudonymised_df = pseudonymise(
        make_documents(spark, rows, "value", "digits", "replaced_kinds"), SECRET_KEY
    )
    assert sort_rows(values(pseudonymised_df, "doc_id", "text")) == sort_rows(rows)
    assert set(values(pseudonymised_df, "value", "size(replaced_kinds)")) == {
        ("value", 0),
        (None, 0),
    }
    assert pseudonymise(make_documents(spark, []), SECRET_KEY).isEmpty()
    with pytest.raises(ValueError, match="need a key"):
        pseudonymise(pseudonymised_df, "")


def test_detects_pii_at_end_of_long_text(spark):
    padding = (
        f"{generate_prose(1, 50_000)} {'a' * 200_000} {'1' * 200_000} {'a.' * 100_000} "
    )
    [text] = replaced(spark, [padding + "4111111111111111"])
    assert text.startswith(padding) and not text.endswith("4111111111111111")


def test_query_masks_all_emails_and_is_reversible(spark, data_dir):
    pseudonymised_df = queries.pseudonymised_documents(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pseudonymised_df))
    originals = values(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    emails = set(re.findall(r"[\w.]+@[\w.]+", " ".join(text for _, text in originals)))
    assert emails and emails.isdisjoint(
        " ".join(values(pseudonymised_df, "text")).split()
    )
    assert (
        values(
            depseudonymise(pseudonymised_df, queries.DEMO_PSEUDONYM_KEY),
            "doc_id",
            "text",
        )
        == originals
    )
