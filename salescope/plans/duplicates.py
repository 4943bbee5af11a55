"""Customers that were entered twice under varied names, addresses or e-mail addresses."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.cumulative import stored
from salescope.operators.graph import connected_components
from salescope.operators.joins import join_exploded, join_splitting_hot_keys
from salescope.sources.tables import SalesTables

FEATURES = ("name", "address", "email")
_NOT_PLAIN = re.compile("[^a-z0-9]+")


def letters_and_digits(text: str) -> str:
    """``text`` decomposed, in lower case, with nothing but letters and digits."""
    if text.isascii():
        return _NOT_PLAIN.sub("", text.lower())
    return "".join(c for c in unicodedata.normalize("NFKD", text).lower() if unicodedata.category(c)[0] in "LN")


@F.pandas_udf(T.StringType())
def cleaned(texts: pd.Series) -> pd.Series:
    return texts.map(letters_and_digits, na_action="ignore")


def _without_one(text: Column) -> Column:
    """Hashes of ``text`` and of each string that lacks one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def similar_values(values: DataFrame) -> DataFrame:
    """Per ``value`` the array ``near``: itself and the other values that differ by one character.

    Two such strings share a string that lacks at most one character of either. Only a limited number of
    strings can share one, whatever the number of customers."""
    keyed = values.select("value", F.explode(_without_one(F.col("value"))).alias("key"))
    pairs = join_exploded(keyed, keyed.toDF("other", "key"), "key").where(F.levenshtein("value", "other", 1) == 1)
    near = pairs.groupBy("value").agg(F.collect_set("other").alias("near"))
    return values.join(near, "value", "left").select(
        "value", F.concat(F.array("value"), F.coalesce("near", F.array().cast("array<string>"))).alias("near")
    )


def matching_customers(t: SalesTables) -> DataFrame:
    """Links ``u``, ``v`` that connect customers of whom at least two features agree.

    Customers are first grouped by two features. A group is linked to its smallest id instead of all pairs,
    and looks up the groups whose two features are similar to its own."""
    features = stored(t.store_customer.select(
        "customer_id", cleaned(F.concat("first_name", "last_name")).alias("name"),
        cleaned(F.concat("address", "city")).alias("address"), cleaned("email").alias("email"),
    ))
    near = {f: stored(similar_values(features.select(F.col(f).alias("value")).where("value != ''").distinct())) for f in FEATURES}
    links = []
    for a, b in combinations(FEATURES, 2):
        known = features.select("customer_id", F.col(a).alias("a"), F.col(b).alias("b")).where("a != '' AND b != ''")
        # Spark takes texts for shorter than they are; groups are sorted and merged, as a driver can't hold those of a large store.
        groups = stored(known.groupBy("a", "b").agg(F.min("customer_id").alias("first"))).hint("merge")
        links.append(known.join(groups, ["a", "b"]).select(F.col("customer_id").alias("u"), F.col("first").alias("v")))
        by_a = join_splitting_hot_keys(groups, near[a].toDF("a", "near_a"), "a")
        by_both = join_splitting_hot_keys(by_a.hint("merge"), near[b].toDF("b", "near_b"), "b")
        varied = by_both.where("size(near_a) > 1 OR size(near_b) > 1").select(F.col("first").alias("u"), F.explode("near_a").alias("a"), "near_b")
        varied = varied.select("u", "a", F.explode("near_b").alias("b"))
        links.append(join_exploded(varied, groups, ["a", "b"]).select("u", F.col("first").alias("v")))
    return reduce(DataFrame.union, links).where("u != v")


def merge_duplicate_customers(t: SalesTables, out: str) -> DataFrame:
    """Finds customers entered more than once and writes ``out/store_customer`` and ``out/invoice`` without the copies.

    Name, address with city, and e-mail address are compared by their letters and digits; two of them agree
    if they are equal or differ by one character. Customers with two agreeing features are one person, also
    through others. The smallest id of a person is kept: its customer row stays unchanged, the others go, and
    invoices of these name the kept id. Returns ``customer_id`` and ``kept_id`` of everyone entered more than once.
    """
    people = stored(connected_components(matching_customers(t)).toDF("customer_id", "kept_id"))
    folder = out.rstrip("/")
    gone = people.where("customer_id != kept_id")
    t.store_customer.join(gone, "customer_id", "left_anti").write.mode("overwrite").parquet(f"{folder}/store_customer")
    moved = join_splitting_hot_keys(t.invoice, gone, "customer_id", "left")
    invoices = moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(t.invoice.columns)
    invoices.write.mode("overwrite").parquet(f"{folder}/invoice")
    return people
