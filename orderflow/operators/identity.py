"""Linking customer codes that belong to one person.

Two codes are linked when they share a tax id (digits only) or an email
(trimmed, lower-cased); links are transitive.  The groups are the
connected components of the graph of codes and identifying facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import digits_only, is_filled, norm_code, trimmed
from orderflow.operators.components import connected_components


def identity_facts(*sources: DataFrame) -> DataFrame:
    """Distinct (code, fact) pairs from tables with customer_code, tax_id, email."""
    facts = None
    for s in sources:
        base = s.where(is_filled("customer_code")).select(
            norm_code("customer_code").alias("code"),
            digits_only("tax_id").alias("_tax"),
            F.lower(trimmed("email")).alias("_email"),
        )
        tax = base.where(F.col("_tax") != "").select("code", F.concat(F.lit("t:"), "_tax").alias("fact"))
        email = base.where(F.col("_email") != "").select("code", F.concat(F.lit("e:"), "_email").alias("fact"))
        part = tax.unionByName(email)
        facts = part if facts is None else facts.unionByName(part)
    return facts.distinct()


def all_codes(*sources: DataFrame) -> DataFrame:
    codes = None
    for s in sources:
        part = s.where(is_filled("customer_code")).select(norm_code("customer_code").alias("code"))
        codes = part if codes is None else codes.unionByName(part)
    return codes.distinct()


def resolve_identities(codes: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per code: its cluster (smallest code of its group) and the group size."""
    # Codes sort before facts, so the smallest node of a component is a code.
    edges = facts.select(F.concat(F.lit("c:"), "code").alias("node"), "fact")
    found = connected_components(edges, "node", "fact").where(F.col("node").startswith("c:"))
    clusters = found.select(F.substring("node", 3, 1 << 30).alias("code"), F.substring("component", 3, 1 << 30).alias("cluster"))
    labels = codes.join(clusters, "code", "left").select("code", F.coalesce("cluster", "code").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select(F.col("code").alias("customer_code"), "cluster", "size")
