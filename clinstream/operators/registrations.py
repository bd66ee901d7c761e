"""Find patients who are registered more than once, despite typing errors.

Two registrations are compared when one of name, birth date and address is equal and the others are
at most a typing error apart.  Whether that is more than chance is learned from the registrations
themselves: what agrees by chance is counted over all values, and how often the fields of one
person are equal is estimated from the compared pairs.
"""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstream.functions import hl7
from clinstream.operators.patients import link_identifiers
from clinstream.session import new_run_dir

FIELDS = ["name", "birth_date", "address"]
#: Groups agree in the first field and nearly in the second; the third splits large groups.
BLOCKS = [("name", "birth_date", "address"), ("address", "birth_date", "name"), ("birth_date", "name", "address")]


def latest_registrations(texts: DataFrame) -> DataFrame:
    """Per record number: name, birth date and address (PID-5, 7 and 11) of the latest message that has all three."""
    lines = hl7.segment_lines(F.col("message"))
    pid = hl7.first_segment(lines, "PID")
    parts = hl7.elements(F.col("pid"))
    rows = (texts.select("source", "message_no", hl7.message_date(F.get(lines, F.lit(0))).alias("day"), pid.alias("pid"))
            .select("source", "message_no", "day", hl7.pid_mrn(F.col("pid")).alias("mrn"),
                    *[F.nullif(hl7.element(parts, n), F.lit("")).alias(name) for name, n in zip(FIELDS, (5, 7, 11))])
            .dropna(subset=["mrn", *FIELDS]))
    latest = F.max(F.struct(F.col("day").isNotNull().alias("dated"), "day", "source", "message_no", *FIELDS))
    return rows.groupBy("mrn").agg(latest.alias("r")).select("mrn", *[f"r.{name}" for name in FIELDS])


def spellings(text: Column) -> Column:
    """Digests of a text and of the text without any one of its characters.

    Texts share one if a character was changed, dropped, added or swapped with its neighbour.
    """
    without = lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), without))


def match_registrations(registrations: DataFrame, id_col: str = "registration_id", least_probability: float = 0.9,
                        most_compared: int = 100) -> DataFrame:
    """``person_id`` of every registration: the least id of those judged to be one person.

    Rows need a unique id, ``name``, ``birth_date`` and ``address``.  Rows with a null among them match
    nobody; rows equal in all three are one person.  Groups of more than ``most_compared`` registrations are
    split by the third field.  If a part is still as large, its members agree in all fields up to typing
    errors, and each is compared with the first only.
    """
    rows = registrations.select(F.col(id_col).alias("id"), *FIELDS)
    people = _stored(rows.dropna().groupBy(*FIELDS).agg(F.min("id").alias("id")), "people")
    pairs = _stored(_compared(people, _candidates(people, most_compared)), "pairs")
    chance = {name: _chance(people, name) for name in FIELDS}
    patterns = {tuple(r[name] for name in FIELDS): r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}
    matches = [p for p, probability in match_probabilities(patterns, chance, people.count()).items() if probability >= least_probability]
    same = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.col(f) == v for f, v in zip(FIELDS, p)]) for p in matches], F.lit(False))
    members = pairs.where(same).select(F.struct("a", "b").alias("group"), F.explode(F.array("a", "b")).alias("identifier"))
    linked = link_identifiers(members).select(F.col("identifier").alias("id"), F.col("component_id").alias("first"))
    persons = people.join(linked, "id", "left").select(*FIELDS, F.coalesce("first", "id").alias("person_id"))
    return rows.join(persons, FIELDS, "left").select(F.col("id").alias(id_col), F.coalesce("person_id", "id").alias("person_id"))


def match_quality(found: DataFrame, truth: DataFrame, id_col: str = "registration_id") -> DataFrame:
    """One row: the share of joined pairs that are right, and of patients whose registrations are all joined.

    ``truth`` gives the ``patient`` of every id.  Pairs are counted from group sizes, not listed.
    """
    both = found.join(truth, id_col).groupBy("person_id", "patient").agg(F.count("*").alias("n"))
    pairs = lambda n: F.sum(n * (n - 1) / 2)
    right = both.agg(pairs(F.col("n")).alias("right"))
    joined = both.groupBy("person_id").agg(F.sum("n").alias("n")).agg(pairs(F.col("n")).alias("joined"))
    whole = both.groupBy("patient").agg(F.count("*").alias("persons")).agg(F.avg((F.col("persons") == 1).cast("int")).alias("patients_found"))
    return right.join(joined).join(whole).select(F.try_divide("right", "joined").alias("right_pairs"), "patients_found")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _candidates(people: DataFrame, most: int) -> DataFrame:
    """Pairs of ids (``a`` < ``b``) to compare."""
    keys = F.concat(*[F.transform(spellings(F.col(near)), lambda s: F.struct(F.lit(n).alias("block"), F.xxhash64(F.lit(n), equal, s).alias("key")))
                      for n, (equal, near, _) in enumerate(BLOCKS)])
    groups = _sized(people.select("id", F.inline(keys)))
    third = reduce(lambda c, n: c.when(F.col("block") == n, F.col(BLOCKS[n][2])), range(1, len(BLOCKS)), F.when(F.col("block") == 0, F.col(BLOCKS[0][2])))
    parts = _sized(groups.where(F.col("size") > most).join(people, "id")
                   .select("id", "block", "key", F.explode(spellings(third)).alias("spelling"))
                   .select("id", "block", F.xxhash64("key", "spelling").alias("key")))
    with_first = parts.where((F.col("size") > most) & (F.col("id") != F.col("first"))).select(F.col("first").alias("a"), F.col("id").alias("b"))
    return _within(groups, most).union(_within(parts, most)).union(with_first).distinct()


def _sized(keyed: DataFrame) -> DataFrame:
    """Members of all groups of two or more, with the group's size and first member."""
    keyed = _stored(keyed, "groups")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
    return _stored(keyed.join(sizes, "key"), "sized-groups")


def _within(groups: DataFrame, most: int) -> DataFrame:
    small = groups.where(F.col("size") <= most)
    return small.select("key", F.col("id").alias("a")).join(small.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b")


def _compared(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that agree in all fields up to typing errors, and which fields are equal."""
    side = lambda name: people.select(F.col("id").alias(name), F.struct(*FIELDS).alias(f"of_{name}"))
    a, b = F.col("of_a"), F.col("of_b")
    near = [F.arrays_overlap(spellings(a[f]), spellings(b[f])) for f in FIELDS]
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(reduce(lambda x, y: x & y, near))
            .select("a", "b", *[(a[f] == b[f]).alias(f) for f in FIELDS]))


def _chance(people: DataFrame, field: str) -> tuple[float, float]:
    """How likely two people agree in a field by chance: nearly and exactly."""
    values = people.groupBy(field).agg(F.count("*").cast("double").alias("n")).withColumn("spellings", spellings(F.col(field)))
    equal = values.agg(F.sum(F.col("n") * F.col("n")), F.sum(F.col("n") * F.col("n") * F.size("spellings")), F.sum("n")).first()
    shared = values.select("n", F.explode("spellings").alias("s")).groupBy("s").agg(F.sum("n").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    if not equal[2]:
        return 0.0, 0.0
    pairs = equal[2] ** 2
    return min(max(shared - equal[1], 1.0) / pairs, 1.0), equal[0] / pairs


def match_probabilities(patterns: dict[tuple, int], chance: dict[str, tuple[float, float]], n_people: int, rounds: int = 100) -> dict[tuple, float]:
    """How likely a pair is one person, for each pattern of equal fields (there are at most 8).

    Expectation maximisation: the agreement of true pairs and their number are estimated in turn,
    against the number of pairs expected by chance among all people.
    """
    by_chance = {p: n_people * (n_people - 1) / 2 * prod(chance[f][v] for f, v in zip(FIELDS, p)) for p in patterns}
    agreement, matches = {f: [0.5, 0.5] for f in FIELDS}, sum(patterns.values()) / 2
    probability = {}
    for _ in range(rounds):
        for p in patterns:
            true = matches * prod(agreement[f][v] for f, v in zip(FIELDS, p))
            probability[p] = true / (true + by_chance[p]) if true else 0.0
        weight = {p: n * probability[p] for p, n in patterns.items()}
        matches = sum(weight.values())
        for i, f in enumerate(FIELDS):
            agreement[f] = [(0.01 + sum(w for p, w in weight.items() if p[i] == v)) / (0.02 + matches) for v in (False, True)]
    return probability
