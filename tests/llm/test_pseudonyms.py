"""Test format-preserving pseudonymisation. All keys, numbers and addresses are synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, lit, size

from tests.llm.corpora import (
    generate_edge_case_rows,
    to_row_multiset,
    documents,
    numbered,
    with_conflicting_columns,
)
from wagebasket.llm.feistel import FeistelCipher
from wagebasket.llm.pseudonyms import pseudonymise, restore

KEY = "a key for tests"


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    chars = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97 == 1


def parse_date(text: str) -> date:
    date_format = (
        "%Y-%m-%d" if "-" in text else "%d.%m.%Y" if "." in text else "%m/%d/%Y"
    )
    return datetime.strptime(text, date_format).date()


VALIDATORS = {
    "card": passes_luhn,
    "iban": passes_mod_97,
    "ip": ipaddress.IPv4Address,
    "date": lambda text: 1900 <= parse_date(text).year <= 2099,
    "ssn": re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)....").fullmatch,
    "phone": re.compile(r"\+1 |\+420 |[^+]").match,
    "email": lambda text: text.endswith("@mail.example.com"),
}


def generate_fake_pii(rng: random.Random) -> list[tuple[str, str]]:
    def fill_digits(template: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    card_prefix = fill_digits(
        rng.choice(["4##############", "5### #### #### ###", "3###-######-####"])
    )
    iban_template = fill_digits(
        rng.choice(["DE{:02} #### #### #### #### ##", "GB{:02}WEST##############"])
    )
    day = date(1900, 1, 1) + timedelta(rng.choice([0, 73048, rng.randrange(73049)]))
    return [
        ("card", next(filter(passes_luhn, (f"{card_prefix}{n}" for n in range(10))))),
        ("iban", next(filter(passes_mod_97, map(iban_template.format, range(2, 99))))),
        ("ip", ".".join(str(rng.randrange(rng.choice([10, 256]))) for _ in range(4))),
        ("date", day.strftime(rng.choice(["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]))),
        ("ssn", fill_digits(f"{rng.choice([1, 665, 667, 899]):03}-#1-###1")),
        (
            "phone",
            fill_digits(
                rng.choice(["+1 (###) 555-####", "###-555-####", "+420 ### ### ###"])
            ),
        ),
        ("email", fill_digits("some.one_##@mail.example.com")),
    ]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    rng = random.Random(1)
    pii_by_doc = [generate_fake_pii(rng) for _ in range(60)]
    texts = [", Ü ".join(value for _, value in values) + "." for values in pii_by_doc]
    docs_df = numbered(spark, texts)
    pseudonymised_df = spark.createDataFrame(pseudonymise(docs_df, KEY).toArrow())
    for row in pseudonymised_df.collect():
        assert shape(row.text) == shape(texts[row.doc_id])
        for (kind, original), pseudonym in zip(
            pii_by_doc[row.doc_id], row.pseudonyms, strict=True
        ):
            assert (
                pseudonym.kind == kind
                and pseudonym.value in row.text
                and VALIDATORS[kind](pseudonym.value)
            )
            assert original not in row.text
    assert to_row_multiset(restore(pseudonymised_df, KEY)) == to_row_multiset(docs_df)


def test_pseudonyms_are_deterministic_per_key_across_formats(spark):
    texts = [
        "4111111111111111 on 2001-02-03T10:00 from +1 (202) 555-0143 by Ann@example.org",
        "4111 1111 1111 1111; 03.02.2001; 202-555-0143; ann@example.org",
    ]
    docs_df = numbered(spark, texts)
    (first_values,), (second_values,) = (
        pseudonymise(docs_df, KEY).sort("doc_id").select("pseudonyms.value").collect()
    )
    assert first_values[0] == second_values[0].replace(" ", "")
    assert parse_date(first_values[1]) == parse_date(second_values[1])
    assert re.findall(r"\d+", first_values[2])[1:] == second_values[2].split("-")
    assert first_values[3] == second_values[3]
    rekeyed_row = pseudonymise(docs_df.filter("doc_id = 0"), "another key").first()
    assert not {pseudonym.value for pseudonym in rekeyed_row.pseudonyms} & set(
        first_values
    )


def test_texts_without_valid_pii_are_unchanged(spark):
    invalid_pii = (
        "4111111111111112, 2023-02-29, 31.04.2020, 1899-12-31, 0000-00-00, 666-12-3456, "
        "123-00-4567, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, DE00123456789012345678, "
        "x4111111111111111, +12 34, a@b"
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, [*generate_edge_case_rows(), (1, invalid_pii), (2, "1" * 9999)]
        )
    )
    result_df = pseudonymise(docs_df, KEY)
    assert result_df.columns == docs_df.columns
    assert to_row_multiset(result_df.drop("pseudonyms")) == to_row_multiset(
        docs_df.drop("pseudonyms")
    )
    assert set(to_row_multiset(result_df, size("pseudonyms"))) == {(0,)}
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs_df, "")


def test_feistel_cipher_is_a_permutation_of_its_domain(spark):
    radixes = [7, 10, 3]
    digits = array([(col("id") % radix).cast("int") for radix in radixes])
    permuted = FeistelCipher(KEY).permute(digits, lit(radixes), lit("tweak"))
    pairs = spark.range(210).select(digits, permuted).collect()
    assert sorted(ciphertext for _, ciphertext in pairs) == sorted(
        plaintext for plaintext, _ in pairs
    )
    assert sum(plaintext == ciphertext for plaintext, ciphertext in pairs) < 8
