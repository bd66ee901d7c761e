"""Matching of patients registered more than once.  All names, dates and addresses are made up."""

import random

import pytest
from pyspark.sql import functions as F

from clinstream.operators.registrations import match_quality, match_registrations, spellings

SCHEMA = "registration_id string, name string, birth_date string, address string"


def mistyped(text, rng):
    at, letter = rng.randrange(len(text) - 1), rng.choice("abcdefgh0123456789")
    return rng.choice([text[:at] + letter + text[at + 1:], text[:at] + text[at + 1:], text[:at] + letter + text[at:],
                       text[:at] + text[at + 1] + text[at] + text[at + 2:]])


def people(n, rng):
    """People with common names, of whom every other one shares a family name and address with the one before."""
    syllables = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti"]
    word = lambda k: "".join(rng.choice(syllables) for _ in range(k)).title()
    rows = []
    for i in range(n):
        family, home = (rows[-1][0].split("^")[0], rows[-1][2]) if i % 2 else (word(3), f"{rng.randrange(1, 999)} {word(3)} St^^{word(2)}")
        rows.append((f"{family}^{word(2)}", f"{rng.randrange(1930, 2020)}{rng.randrange(1, 13):02}{rng.randrange(1, 29):02}", home))
    return rows


@pytest.fixture(scope="module")
def registered(spark):
    rng = random.Random(3)
    rows = []
    for i, values in enumerate(people(300, rng)):
        right = rng.randrange(3)
        rows += [(f"{i}#A", *values), (f"{i}#B", *[v if n == right else mistyped(v, rng) for n, v in enumerate(values)])]
    return spark.createDataFrame(rows, SCHEMA)


def test_finds_mistyped_registrations_and_keeps_families_apart(registered):
    found = match_registrations(registered)
    assert found.count() == registered.count()
    truth = registered.select("registration_id", F.substring_index("registration_id", "#", 1).alias("patient"))
    quality = match_quality(found, truth).first()
    assert quality["right_pairs"] >= 0.9 and quality["patients_found"] >= 0.9


def test_large_groups_lose_no_match(spark, registered):
    """Forty patients called alike and born on nearly the same day, so that groups must be split."""
    alike = registered.where("registration_id like '%A'").limit(40).select("registration_id", F.lit("Lo^Ra").alias("name"), F.lit("19000101").alias("birth_date"), "address")
    again = alike.select(F.concat("registration_id", F.lit("2")), "name", F.lit("1900101"), F.concat("address", F.lit("x")))
    rows = registered.where("name != 'Lo^Ra'").join(alike, "registration_id", "left_anti").union(alike).union(again)
    split, whole = (dict(match_registrations(rows, most_compared=most).collect()) for most in (3, 10_000))
    assert split == whole
    assert all(split[r[0]] == split[r[0] + "2"] for r in alike.collect())


def test_nulls_copies_and_empty_tables(spark):
    rows = [("b", "Lo^Ra", "19500101", "1 Mi St"), ("a", "Lo^Ra", "19500101", "1 Mi St"), ("c", None, "19500101", "1 Mi St"), ("d", None, None, None)]
    assert dict(match_registrations(spark.createDataFrame(rows, SCHEMA)).collect()) == {"a": "a", "b": "a", "c": "c", "d": "d"}
    assert match_registrations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_typing_error_leaves_a_common_spelling(spark):
    pairs = [("1950", "1951", True), ("1950", "190", True), ("1950", "19350", True), ("1950", "1590", True), ("1950", "2951", False), ("", "a", True)]
    got = spark.createDataFrame(pairs, "a string, b string, same boolean").select(F.arrays_overlap(spellings(F.col("a")), spellings(F.col("b"))), "same")
    assert all(found == same for found, same in got.collect())
