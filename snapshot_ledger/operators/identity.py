"""Identity verification of the people behind companies, across both registers.

A person who controls a company and also runs it has a PSC statement and an officer
appointment, each with a verification status of its own. These operators link the two,
find where they disagree, rank the people whose missing check holds back most companies,
and follow each company's compliance over time.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.operators.officers import officer_current
from snapshot_ledger.operators.ordered import DAY_SECONDS, next_row, previous_row, running_sum, time_bucket
from snapshot_ledger.operators.ownership import psc_current

INDIVIDUAL = "individual-person-with-significant-control"
# Histories are scanned in stretches of this length, so that a long one has many tasks.
STRETCH_SECONDS = 90 * DAY_SECONDS
# Two running counts share one sum: unverified records in its lowest bits, above them all that count.
COUNT_BITS = 31


def is_verified(verification: Column) -> Column:
    """True for a normalised status of 'verified'; a missing one isn't verified."""
    return F.coalesce(verification == "verified", F.lit(False))


def composed(text: Column) -> Column:
    """Text in Unicode normal form C.

    Text of characters below U+0300 is in that form already and isn't sent to Python.
    """

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return F.coalesce(F.pandas_udf(normalize, "string")(F.when(text.rlike(r"[^\x{0}-\x{2FF}]"), text)), text)


def name_words(name: Column) -> Column:
    """The set of words of a name, as a sorted array.

    Case, word order and punctuation make no difference; accents and middle names do.
    """
    words = F.split(F.lower(composed(name)), r"\P{L}+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda word: word != "")))


def controller_identity_links(pscs: DataFrame, officers: DataFrame) -> DataFrame:
    """Pairs of a current individual PSC and a current officer of one company with one name.

    Takes the results of ``psc_current`` and ``officer_current``. ``conflict`` tells that
    only one of the two records is verified. A person with two appointments gives two rows.
    """
    people = pscs.filter(F.col("active") & (F.col("kind") == INDIVIDUAL))
    people = people.select("psc_id", "company_number", F.col("verification").alias("psc_verification"), name_words(F.col("name")).alias("words"))
    serving = officers.filter("active").select(
        "appointment_id", "company_number", "officer_id", F.col("verification").alias("officer_verification"), name_words(F.col("name")).alias("words")
    )
    paired = people.filter(F.size("words") > 0).join(serving, ["company_number", "words"])
    return paired.select(
        "psc_id",
        "appointment_id",
        "company_number",
        "officer_id",
        "psc_verification",
        "officer_verification",
        (is_verified(F.col("psc_verification")) != is_verified(F.col("officer_verification"))).alias("conflict"),
    )


def verification_priorities(pscs: DataFrame, officers: DataFrame, links: DataFrame) -> DataFrame:
    """Per officer with an unverified record: the companies it holds back, and how many of
    them verifying this one person would complete.

    Unverified records are current PSC statements and directorships. An appointment belongs
    to its officer, a PSC statement to every officer that ``links`` pairs it with.
    """
    waiting = ~is_verified(F.col("verification"))
    statements = pscs.filter(F.col("active") & waiting).select("psc_id", "company_number")
    directorships = officers.filter(F.col("active") & (F.col("officer_role") == "director") & waiting).select("officer_id", "company_number")
    per_company = statements.select("company_number").unionByName(directorships.select("company_number")).groupBy("company_number")
    same_person = links.select("psc_id", "officer_id").distinct()
    owned = statements.join(same_person, "psc_id").select("officer_id", "company_number").unionByName(directorships)
    held = owned.groupBy("officer_id", "company_number").agg(F.count(F.lit(1)).alias("own"))
    totals = held.join(per_company.agg(F.count(F.lit(1)).alias("all_open")), "company_number").groupBy("officer_id")
    totals = totals.agg(
        F.sum("own").alias("open_records"), F.count(F.lit(1)).alias("companies"), F.count_if(F.col("own") == F.col("all_open")).alias("completed")
    )
    checked = officers.filter(is_verified(F.col("verification"))).select("officer_id", F.lit(True).alias("verified_elsewhere")).distinct()
    return totals.join(checked, "officer_id", "left").withColumn("verified_elsewhere", F.coalesce("verified_elsewhere", F.lit(False)))


def identity_compliance_periods(psc_records: DataFrame, officer_records: DataFrame) -> DataFrame:
    """Periods in which a company's controllers and directors were all verified, or not.

    At any time the newest record of each statement and appointment fetched so far stands.
    A fetch that changes it moves its company's counts (and those of the company it named
    before), and the running sums of these moves give the state: ``none`` when no record
    counts, ``verified`` when all that do are verified, else ``open``. The last period has
    no ``valid_to``.
    """
    fetched = psc_current(psc_records, per_fetch=True).select(F.lit("psc").alias("register"), F.col("psc_id").alias("record_id"), "company_number", "fetched_at", "active", "verification")
    directs = F.col("active") & F.coalesce(F.col("officer_role") == "director", F.lit(False))
    appointed = officer_current(officer_records, per_fetch=True).select(
        F.lit("officer").alias("register"), F.col("appointment_id").alias("record_id"), "company_number", "fetched_at", directs.alias("active"), "verification"
    )
    unverified = F.when(is_verified(F.col("verification")), 0).otherwise(1)
    weight = F.when(F.col("active"), F.lit(1 << COUNT_BITS) + unverified).otherwise(F.lit(0)).cast("long")
    standing = fetched.unionByName(appointed).select("register", "record_id", "company_number", "fetched_at", weight.alias("weight"))
    bucket = time_bucket(F.col("fetched_at"), STRETCH_SECONDS)
    standing = previous_row(standing, ["register", "record_id"], ["fetched_at"], ["company_number", "weight"], bucket)
    gained = F.struct("company_number", "weight")
    lost = F.when(F.col("prev_exists"), F.struct(F.col("prev_company_number").alias("company_number"), (-F.col("prev_weight")).alias("weight")))
    moves = standing.select("fetched_at", F.explode(F.array_compact(F.array(gained, lost))).alias("move")).groupBy("move.company_number", "fetched_at")
    moves = moves.agg(F.sum("move.weight").alias("weight"))

    summed = running_sum(moves, ["company_number"], [F.col("fetched_at")], bucket, F.col("weight"), "total")
    counted, unverified = F.shiftright("total", COUNT_BITS), F.col("total").bitwiseAND((1 << COUNT_BITS) - 1)
    state = F.when(F.col("counted") == 0, "none").when(F.col("unverified") == 0, "verified").otherwise("open")
    states = summed.select("company_number", "fetched_at", counted.alias("counted"), unverified.alias("unverified")).withColumn("state", state)
    turns = previous_row(states, ["company_number"], ["fetched_at"], ["state"], bucket).filter(~F.col("prev_exists") | (F.col("prev_state") != F.col("state")))
    turns = turns.select("company_number", "fetched_at", "state", "counted", "unverified", F.col("fetched_at").alias("start"))
    periods = next_row(turns, ["company_number"], ["fetched_at"], ["start"], bucket)
    return periods.select("company_number", F.col("fetched_at").alias("valid_from"), F.col("next_start").alias("valid_to"), "state", "counted", "unverified")
