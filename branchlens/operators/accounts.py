"""People with several accounts, found by the names and birth dates on their
sign-up forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.names import letter_pairs
from branchlens.operators.components import connected_components
from branchlens.operators.summary import branch_summary
from branchlens.params import ReportParams
from branchlens.session import cut_lineage
from branchlens.sources.tables import SourceTables

PRESET_BIRTH_DATE = "1970-01-01"


def signed_names(src: SourceTables) -> DataFrame:
    """(birth_date, pairs, user_id, person): every distinct birth date and set
    of letter pairs that an account signed up with, under a number of its own
    (``person``).  The form's preset date doesn't count as one."""
    forms = (src["registrations"].where(F.col("birth_date") != F.lit(PRESET_BIRTH_DATE).cast("date"))
             .select(F.col("userid_connect").alias("user_id"), "birth_date", letter_pairs("full_name").alias("pairs"))
             .where(F.size("pairs") > 0).distinct())
    return forms.join(src["users_new"].select(F.col("userid_connect").alias("user_id")), "user_id", "left_semi")


def alike_names(names: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between names (``id``, birth_date, pairs; no name twice)
    with the same birth date that share at least ``percent`` of the letter
    pairs found in either.

    Names that alike must share one of their rarest pairs: of n pairs, the first
    n * (100 - percent) / 100 + 1 in order of rarity.  Only names which do are
    compared, so that a common date or syllable doesn't bring all together."""
    each = names.select("id", "birth_date", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    common = each.groupBy("birth_date", "pair").agg(F.count("*").alias("times"))
    rarity = F.row_number().over(Window.partitionBy("id").orderBy("times", "pair"))  # a name's own pairs
    rare = (each.join(common, ["birth_date", "pair"]).withColumn("place", rarity)
            .where(F.col("place") <= F.floor(F.col("size") * (100 - percent) / 100) + 1)
            .select("id", "birth_date", "size", "pair"))
    one = rare.select("birth_date", "pair", F.col("id").alias("a"), F.col("size").alias("size_a"))
    other = rare.select("birth_date", "pair", F.col("id").alias("b"), F.col("size").alias("size_b"))
    candidates = (one.join(other, ["birth_date", "pair"])
                  .where((F.col("a") < F.col("b")) & (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent))
                  .select("a", "b").distinct())
    shared = F.size(F.array_intersect("pairs_a", "pairs_b"))
    return (candidates.join(names.select(F.col("id").alias("a"), F.col("pairs").alias("pairs_a")), "a")
            .join(names.select(F.col("id").alias("b"), F.col("pairs").alias("pairs_b")), "b")
            .where(shared * (100 + percent) >= (F.size("pairs_a") + F.size("pairs_b")) * percent)
            .select("a", "b"))


def duplicate_accounts(src: SourceTables, percent: int = 60) -> DataFrame:
    """One row per account of a person with several: user_id, person_id (the
    smallest of the person's accounts) and accounts (how many there are).

    Accounts belong together if their forms have the same birth date and alike
    names, directly or through other accounts.  Accounts with the very same
    name are linked in a row first, so only different names are compared."""
    signed = cut_lineage(signed_names(src))
    names = cut_lineage(signed.groupBy("birth_date", "pairs").agg(F.min("user_id").alias("first"))
                        .withColumn("id", F.monotonically_increasing_id()))
    same = (signed.join(names, ["birth_date", "pairs"]).select(F.col("first").alias("a"), F.col("user_id").alias("b")))
    first = names.select("id", "first")
    alike = (alike_names(names, percent).join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    people = cut_lineage(connected_components(same.union(alike)))
    sizes = people.groupBy("component").agg(F.count("*").alias("accounts"))
    return people.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("person_id"), "accounts")


def weekly_people(activity: DataFrame, accounts: DataFrame, params: ReportParams) -> DataFrame:
    """The weekly totals of the branch summary with each person counted once
    per branch and week, whichever of their accounts they used."""
    people = accounts.select("user_id", "person_id")
    once = activity.join(people, "user_id", "left").withColumn("user_id", F.coalesce("person_id", "user_id"))
    return branch_summary(once, params).where("is_total")
