"""Generate synthetic campaign data of any size for demos and load tests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when

from reachcast.functions.draws import (
    bernoulli,
    seeded_hash,
    normal,
    uniform_choice,
    uniform_int,
)
from reachcast.settings import CUSTOMER_COL, LABEL_COL, SENT_COL, check_fraction

ROWS_PER_TASK = 5_000_000

# Levels of the two categorical features.
CHANNELS = ("email", "social", "push")
CAMPAIGN_TYPES = ("promotional", "informational", "loyalty")

# Thresholds for recent buyers and high-income customers.
RECENT_PURCHASE_DAYS = 60
HIGH_INCOME = 60_000


@dataclass(frozen=True)
class ResponseRule:
    """An additive open-probability model: a base rate, an uplift per attribute, and a cap."""

    name: str
    base: float
    recent: float
    high_income: float
    email: float
    promotional: float
    cap: float

    def probability(self) -> Column:
        """Return a customer's open probability. Null attributes add no uplift."""
        uplifts = (
            when(col("last_purchase_days") < RECENT_PURCHASE_DAYS, self.recent),
            when(col("income") > HIGH_INCOME, self.high_income),
            when(col("campaign_channel") == "email", self.email),
            when(col("campaign_type") == "promotional", self.promotional),
        )
        total = sum((uplift.otherwise(0.0) for uplift in uplifts), lit(self.base))
        return least(total, lit(self.cap))

    def outcome(self, seed: int = 42, key: str = CUSTOMER_COL) -> Column:
        """Sample a binary label using the open probability."""
        return bernoulli(
            seeded_hash(seed, f"{self.name} response", key), self.probability()
        )


# The two sets of coefficients: a strong signal (best AUC about 0.79) and a mild one (about 0.68).
STRONG_RESPONSE = ResponseRule(
    "strong",
    base=0.05,
    recent=0.40,
    high_income=0.20,
    email=0.25,
    promotional=0.15,
    cap=0.95,
)
MILD_RESPONSE = ResponseRule(
    "mild",
    base=0.10,
    recent=0.20,
    high_income=0.10,
    email=0.15,
    promotional=0.10,
    cap=0.90,
)


def generate_customers(
    spark: SparkSession,
    n_customers: int = 10_000,
    seed: int = 42,
    sent_share: float = 0.8,
) -> DataFrame:
    """Generate customers 1 to n with independent attributes, reproducible by seed on any cluster."""
    check_fraction("sent_share", sent_share)

    def hash_attribute(attribute: str) -> Column:
        return seeded_hash(seed, attribute, CUSTOMER_COL)

    order_value = normal(hash_attribute("avg_order_value"), mean=100, deviation=30)
    attributes = {
        "age": uniform_int(hash_attribute("age"), 18, 69),
        "income": normal(hash_attribute("income"), mean=50_000, deviation=15_000).cast(
            "long"
        ),
        "tenure": uniform_int(hash_attribute("tenure"), 1, 119),
        "last_purchase_days": uniform_int(hash_attribute("last_purchase_days"), 1, 364),
        "avg_order_value": greatest(lit(20), least(order_value, lit(300))).cast("long"),
        "campaign_channel": uniform_choice(
            hash_attribute("campaign_channel"), CHANNELS
        ),
        "campaign_type": uniform_choice(
            hash_attribute("campaign_type"), CAMPAIGN_TYPES
        ),
        SENT_COL: bernoulli(hash_attribute(SENT_COL), sent_share),
    }
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_customers // ROWS_PER_TASK
    )
    ids = spark.range(1, n_customers + 1, numPartitions=n_partitions).toDF(CUSTOMER_COL)
    return ids.withColumns(attributes)


def generate_campaign(
    spark: SparkSession,
    n_customers: int = 10_000,
    seed: int = 42,
    sent_share: float = 0.8,
    rule: ResponseRule = STRONG_RESPONSE,
) -> DataFrame:
    """Generate a campaign history with a label for every customer, contacted or not."""
    customers = generate_customers(spark, n_customers, seed, sent_share)
    return customers.withColumn(LABEL_COL, rule.outcome(seed))
