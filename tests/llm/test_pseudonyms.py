"""Tests that pseudonyms are format-preserving, valid, one-to-one and consistent for equal values.

All addresses, numbers, keys and secrets in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import ipaddress
import itertools
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from railgauge.llm import queries
from railgauge.llm.pseudonyms import (
    feistel_permute,
    build_pseudonym_report,
    pseudonymize,
)
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_rows_equal, get_query_plan, settings

KEY = "a key for the tests"
SENSITIVE_VALUES = {
    "Zoé.Doe+7@mail3.example.com": "email",
    "0123456789abcdef0123456789abcdef01234567": "secret",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "192.0.2.41": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "123-45-6789": "social_security",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
}
NON_SENSITIVE_TEXTS = [
    "4111111111111112 fails the check digit, and so does DE88370400440532013000",
    "2023-02-30 and 31/04/2023 and 13/13/2020 are no dates",
    "256.1.1.1 is no address, nor is version 1.2.3.4.5",
    "000-12-3456, 666-12-3456, 0.4111111111111111, a4111111111111111, 12345, CC BY 4.0, me@home",
]


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-zà-þ]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(number):
    terms = [
        int(digit) << i % 2 for i, digit in enumerate(reversed(extract_digits(number)))
    ]
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


@pytest.fixture(scope="module")
def replace(corpus):
    def pseudonymize_texts(texts, key=KEY):
        rows = sorted(
            build_pseudonym_report(corpus(make_documents(list(texts))), key).collect()
        )
        return dict(zip(texts, rows, strict=True))

    return pseudonymize_texts


@pytest.fixture(scope="module")
def new(replace):
    return {value: row.text for value, row in replace(SENSITIVE_VALUES).items()}


def test_pseudonyms_preserve_unicode_script_and_case(replace):
    def get_scripts_and_case(name):
        return [
            (unicodedata.name(letter).split()[0], letter.isupper()) for letter in name
        ]

    # Use long names because a permutation can leave individual letters unchanged by chance.
    names = [
        name * 8
        for name in "Иванов Παπάς Żółć ÿßœ محمود שלום 王小明 김민수 たなかタロウ".split()
    ]
    results = replace([f"{name}@example.com" for name in names])
    for name, row in zip(names, results.values(), strict=True):
        pseudonym = row.text.partition("@")[0]
        assert get_scripts_and_case(pseudonym) == get_scripts_and_case(name)
        assert sum(map(str.__eq__, pseudonym, name)) < 0.6 * len(name), pseudonym


def test_distinct_letters_get_distinct_pseudonyms(replace):
    letters = filter(str.isalpha, map(chr, [*range(0x700), *range(0x4E00, 0x4E80)]))
    results = replace([f"{letter}@a.example" for letter in letters])
    assert len({row.text for row in results.values()}) == len(results)
    assert all(
        len(row.text) == len(email) and row.text[0].isalpha()
        for email, row in results.items()
    )


def test_feistel_permutation_is_invertible_with_key(frame):
    radices, secret = [3, 10, 7], "secret"
    inputs = [list(values) for values in itertools.product(*map(range, radices))]
    input_df = frame("digits array<int>", [(values,) for values in inputs])
    outputs = input_df.select(
        feistel_permute(F.col("digits"), F.lit(radices), F.lit(secret))
    ).collect()

    def sha256_hex(*parts):
        texts = [
            ",".join(map(str, p)) if isinstance(p, list) else str(p) for p in parts
        ]
        return hashlib.sha256(":".join(texts).encode()).hexdigest()

    def invert_permutation(state):
        for round_index in reversed(range(10)):
            seed = sha256_hex(
                secret, round_index, radices, state[1 - round_index % 2 :: 2]
            )
            for i in range(round_index % 2, len(state), 2):
                state[i] = (state[i] - int(sha256_hex(seed, i)[:15], 16)) % radices[i]
        return state

    assert sum(output == original for (output,), original in zip(outputs, inputs)) < 8
    assert [invert_permutation(list(output)) for (output,) in outputs] == inputs


def test_detects_each_pii_type_in_text_and_preserves_format(replace, new):
    assert all(
        new[value] != value and shape(new[value]) == shape(value)
        for value in SENSITIVE_VALUES
    )
    template = "🙂 " + " and, ".join(['("{}").'] * len(SENSITIVE_VALUES)) + " {} {}\n"
    values = [*SENSITIVE_VALUES, "+1 (202) 555-0143", "192.0.2.41"]
    (row,) = replace([template.format(*values)]).values()
    assert row.text == template.format(*map(new.get, values))
    assert row.kinds == [SENSITIVE_VALUES[value] for value in values]


def test_pseudonyms_pass_validation(new):
    for value, kind in SENSITIVE_VALUES.items():
        compact = new[value].replace(" ", "")
        if kind == "card":
            assert passes_luhn(compact) and compact[0] == value[0]
        if kind == "iban":
            assert (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )
    assert ipaddress.ip_address(new["192.0.2.41"])
    assert new["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_match_across_formats_and_differ_across_keys(replace, new):
    assert extract_digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]
    assert extract_digits(new["+1 (202) 555-0143"]) == "1" + extract_digits(
        new["202-555-0143"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "1984-02-29T10:00": "%Y-%m-%dT10:00",
        "29/2/1984": "%d/%m/%Y",
        "02/29/1984": "%m/%d/%Y",
        "29 February 1984": "%d %B %Y",
        "February 29, 1984": "%B %d, %Y",
    }
    dates = {
        datetime.strptime(row.text, date_formats[value])
        for value, row in replace(date_formats).items()
    }
    assert len(dates) == 1 and datetime(1984, 2, 29) not in dates
    assert all(
        row.text != new[value]
        for value, row in replace(SENSITIVE_VALUES, "another key").items()
    )


def test_distinct_values_get_distinct_pseudonyms(replace):
    dates = [
        str(date(1900, 1, 1) + timedelta(n)) for n in [*range(0, 73049, 97), 73048]
    ]
    addresses = [f"1.2.{third}.{fourth}" for third in range(3) for fourth in range(256)]
    pseudonyms = {value: row.text for value, row in replace(dates + addresses).items()}
    assert len(set(pseudonyms.values())) == len(pseudonyms)
    assert all(
        1900 <= date.fromisoformat(pseudonyms[day]).year <= 2099 for day in dates
    )
    assert all(ipaddress.ip_address(pseudonyms[address]) for address in addresses)


def test_ignores_values_that_only_resemble_pii(replace):
    long_texts = ["1" * 100_000, "a." * 50_000 + "@", "+1" + " -" * 50_000]
    results = replace(NON_SENSITIVE_TEXTS + long_texts)
    assert all(row.text == text and row.kinds == [] for text, row in results.items())


def test_replaces_pii_at_end_of_long_text(replace, new):
    text = generate_text(1, 100_000)
    (row,) = replace([f"{text} 192.0.2.41"]).values()
    assert row.text == f"{text} {new['192.0.2.41']}"


def test_edge_case_rows_without_pii_are_unchanged(odd, corpus):
    assert_rows_equal(pseudonymize(odd, KEY), odd)
    assert_rows_equal(pseudonymize(corpus([]), KEY), [])
    with pytest.raises(ValueError):
        pseudonymize(odd, "")


def test_pseudonymizes_sample_without_shuffle_or_python_udf(
    spark, sample_dir, sample_texts
):
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: KEY}):
        result_df = queries.pseudonymized_texts(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result_df))
    pii_pattern = r"\S+@\S+|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+|\b[0-9a-fA-F]{40}\b"
    for row in result_df.collect():
        text = sample_texts[row.doc_id]
        cards = filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        values = [*re.findall(pii_pattern, text), *cards]
        assert row.n_replaced == len(values) and (values or row.text == text)
        assert not any(value in row.text for value in values)


def test_default_key_emits_warning(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.get_pseudonym_key(spark)
