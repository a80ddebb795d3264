"""Customer identity: which ids and numbers are one customer, and gender
where the sources leave it unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fold
from strata.operators.graph import bipartite_components
from strata.operators.joins import bounded_broadcast
from strata.plans import gold
from strata.sources.tables import read_raw


def identity_clusters(raw: DataFrame) -> DataFrame:
    """Source ids grouped with every id reachable through shared customer
    numbers (folded), however long the chain."""
    rows = raw.select(F.col("cst_id").alias("id"), fold("cst_key").alias("key"))
    edges = rows.filter(F.col("id").isNotNull() & F.col("key").isNotNull())
    ids = rows.filter(F.col("id").isNotNull()).select("id")
    id_labels, key_labels = bipartite_components(edges, "id", "key", nodes=ids)
    sizes = id_labels.groupBy("label").agg(F.count(F.lit(1)).alias("ids"))
    keys = key_labels.groupBy("label").agg(F.count(F.lit(1)).alias("keys"))
    out = id_labels.join(sizes, "label").join(keys, "label", "left")
    return out.select(F.col("id").alias("cst_id"), F.col("label").alias("cluster_id"),
                      F.col("ids").cast("long"), F.coalesce("keys", F.lit(0)).cast("long").alias("keys"))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of source customer ids linked by shared customer numbers."""
    return identity_clusters(read_raw(spark, folder, "crm_cust_info"))


def _name(c: str = "first_name") -> F.Column:
    return F.upper(F.trim(F.col(c)))


def name_gender_model(known: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, float]:
    """Per first name (trimmed, upper case): how many known customers are
    Female and Male, and the smoothed probability of Female, shrunk toward the
    overall Female share (also returned) so rare names lean on it."""
    counts = known.groupBy(_name().alias("name")).agg(
        F.count(F.when(F.col("gender") == "Female", 1)).alias("female"),
        F.count(F.when(F.col("gender") == "Male", 1)).alias("male"))
    prior = known.agg(F.avg(F.when(F.col("gender") == "Female", 1.0).otherwise(0.0))).first()[0]
    prior = 0.5 if prior is None else float(prior)
    p = (F.col("female") + F.lit(smoothing * prior)) / (
        F.col("female") + F.col("male") + F.lit(smoothing))
    return counts.withColumn("p_female", p), prior


def predict_gender(model: DataFrame, customers: DataFrame, prior: float) -> DataFrame:
    """Most likely gender of each customer by first name (the prior when the
    name was never seen), with its probability and the name's support."""
    m = bounded_broadcast(model.select("name", "p_female", (F.col("female") + F.col("male"))
                                       .alias("support")))
    c = customers.withColumn("__name", _name())
    joined = c.join(m, c["__name"] == m["name"], "left")
    p = F.coalesce(F.col("p_female"), F.lit(prior))
    return joined.select(
        *customers.columns,
        F.when(p >= 0.5, "Female").otherwise("Male").alias("predicted_gender"),
        F.greatest(p, 1 - p).cast("double").alias("confidence"),
        F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("name_support"))


def impute_gender(dim_customer: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Customers whose resolved gender is unknown, with a predicted gender
    learned from the first names of customers whose gender is known."""
    known = dim_customer.filter(F.col("gender").isin("Female", "Male"))
    model, prior = name_gender_model(known, smoothing)
    unknown = dim_customer.filter(F.col("gender") == "n/a").select(
        "customer_key", "customer_number", "first_name")
    return predict_gender(model, unknown, prior)


def gender_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted gender for customers both sources leave unknown."""
    return impute_gender(gold.build_star(spark, folder).dim_customer)
