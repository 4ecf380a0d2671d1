"""Prepare campaign history for modelling: selection, splitting, weighting and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.models.encoding import Encoding
from reachcast.operators import campaigns, levels, sampling
from reachcast.settings import CUSTOMER_COL, LABEL_COL, FeatureConfig
from reachcast.sources.folders import new_shared_path
from reachcast.sources.tables import read_table

_CATEGORIES = FeatureConfig().categorical


def _read_campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_customers")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.get_labelled_sends(_read_campaign_history(spark, data_dir)).select(
        CUSTOMER_COL, LABEL_COL
    )


def _read_known_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.extract_levels(filter_sent(spark, data_dir), _CATEGORIES)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scoring input columns from the campaign history, in model order."""
    return campaigns.select_features(_read_campaign_history(spark, data_dir))


SELECT_FEATURES_SQL = "SELECT * EXCLUDE (sent, opened) FROM campaign_customers"


def filter_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of each customer who was sent the message."""
    return campaigns.get_sent_customers(_read_campaign_history(spark, data_dir))


FILTER_SENT_SQL = """
SELECT * EXCLUDE (sent),
       list_count([age, income, tenure, last_purchase_days, avg_order_value]) = 5
           AND coalesce(opened IN (0, 1), false) AS usable
FROM campaign_customers WHERE sent = 1
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of all customers for the final evaluation."""
    return sampling.holdout_split(
        _read_campaign_history(spark, data_dir).select(CUSTOMER_COL)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random 20% of the labelled sends to the test set, stratified by label."""
    return sampling.stratified_split(_read_labels(spark, data_dir))


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random 30% of all customers as a control audience."""
    return sampling.sample_fraction(
        _read_campaign_history(spark, data_dir).select(CUSTOMER_COL)
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all customers in a reproducible random order."""
    return sampling.shuffle_rows(
        _read_campaign_history(spark, data_dir).select(CUSTOMER_COL)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled sends to five evenly sized folds, stratified by label."""
    return sampling.stratified_folds(_read_labels(spark, data_dir))


STRATIFIED_FOLDS_SQL = """
WITH sends AS (
    SELECT customer_id, opened, min(customer_id) OVER (PARTITION BY opened) AS first_id,
           row_number() OVER (PARTITION BY opened ORDER BY customer_id) AS place
    FROM campaign_customers WHERE sent = 1 AND opened IN (0, 1)
), dealt AS (
    SELECT opened, ((row_number() OVER (ORDER BY first_id, place) - 1) % 5)::INT AS fold FROM sends
), blocks AS (
    SELECT *, row_number() OVER (PARTITION BY opened ORDER BY fold) AS place FROM dealt
)
SELECT customer_id, opened, fold FROM sends JOIN blocks USING (opened, place)
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights so openers and non-openers have equal total weight."""
    labels = _read_labels(spark, data_dir)
    return labels.withColumn("class_weight", sampling.class_weight(labels, "balanced"))


CLASS_WEIGHTS_SQL = """
SELECT customer_id, opened,
       count(*) OVER () / (count(DISTINCT opened) OVER () * count(*) OVER (PARTITION BY opened))
           AS class_weight
FROM campaign_customers WHERE sent = 1 AND opened IN (0, 1)
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize new customers' numeric features using statistics from past sends."""
    encoder = Encoding.fit(filter_sent(spark, data_dir), FeatureConfig(categorical=()))
    scaled_cols = [
        col.alias(name)
        for col, name in zip(encoder.scaled(), encoder.names, strict=True)
    ]
    return read_table(spark, data_dir, "new_customers").select(
        CUSTOMER_COL, *scaled_cols
    )


_SCALED_SQL = """
({0} - (SELECT avg({0}) FROM sends))
    / (SELECT coalesce(nullif(stddev_pop({0}), 0), 1) FROM sends) AS num__{0}"""
STANDARD_SCALE_SQL = f"""
WITH sends AS (SELECT * FROM campaign_customers WHERE sent = 1)
SELECT customer_id, {",".join(map(_SCALED_SQL.format, FeatureConfig().numeric))}
FROM new_customers
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new customers' categorical features using the levels from past sends."""
    new_customers = read_table(spark, data_dir, "new_customers")
    return levels.one_hot_encode(
        new_customers, _read_known_levels(spark, data_dir), _CATEGORIES
    )


_LEVELS_SQL = """
WITH known AS (
    SELECT DISTINCT feature, level_text
    FROM campaign_customers UNPIVOT (level_text FOR feature IN (campaign_channel, campaign_type))
    WHERE sent = 1
), arriving AS (
    SELECT customer_id, feature, level_text
    FROM new_customers
    UNPIVOT INCLUDE NULLS (level_text FOR feature IN (campaign_channel, campaign_type))
)
"""
ONE_HOT_SQL = f"""{_LEVELS_SQL}, kept AS (
    SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY feature ORDER BY level_text) > 1
)
SELECT customer_id, 'cat__' || feature || '_' || kept.level_text AS feature,
       (arriving.level_text IS NOT DISTINCT FROM kept.level_text)::INT AS feature_value
FROM arriving JOIN kept USING (feature)
"""


def unseen_levels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find new customers' category levels absent from past sends; if ``strict``, raise on any."""
    new_customers = read_table(spark, data_dir, "new_customers")
    unseen_df = levels.unseen_levels(
        new_customers, _read_known_levels(spark, data_dir), _CATEGORIES
    )
    return (
        levels.fail_on_unseen_levels(unseen_df, new_shared_path(spark, "unseen-levels"))
        if strict
        else unseen_df
    )


UNSEEN_LEVELS_SQL = f"""{_LEVELS_SQL}
SELECT feature, level_text, count(*) AS n_customers, min(customer_id) AS first_customer_id
FROM arriving ANTI JOIN known USING (feature, level_text)
WHERE level_text IS NOT NULL GROUP BY feature, level_text
"""


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the training set only, save it, and encode the training and test sets."""
    split_df = sampling.stratified_split(
        campaigns.get_training_rows(_read_campaign_history(spark, data_dir))
    )
    encoder = Encoding.fit(split_df.where(~F.col("is_test")))
    encoder.save(spark, new_shared_path(spark, "encoding"))
    return split_df.select(
        CUSTOMER_COL, LABEL_COL, "is_test", encoder.array().alias("features")
    )
