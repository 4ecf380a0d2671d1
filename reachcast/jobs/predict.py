"""Score new customers with a saved model, and explain the scores.

``models_dir`` is either a directory of releases or a single model path from the run log. Models
trained on transaction features require ``transactions``, and derive those features using the
settings saved with the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when

from reachcast.functions.validity import first_missing_reason, all_not_null
from reachcast.jobs.features import with_model_inputs
from reachcast.models.attribution import explain_model
from reachcast.models.open_model import OpenModel
from reachcast.models.store import FOREST, ModelStore
from reachcast.operators import levels
from reachcast.settings import CUSTOMER_COL, SCORE_COL
from reachcast.sources.csv_files import csv_error_reason
from reachcast.sources.folders import scratch_folder, stage
from reachcast.sources.tables import write_table
from reachcast.sources.uploads import Uploads


def predict(
    customers: DataFrame,
    models_dir: str,
    output_dir: str,
    model_name: str = FOREST,
    *,
    transactions: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return ``scores``: every input row with ``rejected`` and ``pred_open_prob``.

    Malformed CSV lines and rows missing a numeric feature get a null probability and are written to
    ``rejected`` with a reason. With ``strict``, any categorical level not seen in training fails the
    job before scoring, and all such levels are written to ``unseen_levels``.
    """
    spark = customers.sparkSession
    model = ModelStore(spark, models_dir).load(model_name)
    features = model.encoding.features
    scored = model.score(with_model_inputs(customers, transactions, features))
    if strict:
        has_ids = CUSTOMER_COL in customers.columns
        with_ids = (
            customers
            if has_ids
            else customers.withColumn(CUSTOMER_COL, lit(None).cast("long"))
        )
        known_levels = model.encoding.known_levels(spark)
        unseen_levels = levels.unseen_levels(
            with_ids, known_levels, features.categorical
        )
        levels.fail_on_unseen_levels(unseen_levels, f"{output_dir}/unseen_levels")

    scored = scored.withColumn("rejected", col(SCORE_COL).isNull())
    scores = write_table(scored, f"{output_dir}/scores")
    reason = coalesce(csv_error_reason(scores), first_missing_reason(features.numeric))
    rejected = (
        scores.where("rejected")
        .drop("rejected", SCORE_COL)
        .withColumn("reason", reason)
    )
    write_table(rejected, f"{output_dir}/rejected")
    return scores


def score_uploads(
    uploads: Uploads,
    models_dir: str,
    output_dir: str,
    model_name: str = FOREST,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write and return ``scores``: every data line with its ``status`` and ``pred_open_prob``.

    The status is the first match among ``missing_columns``, ``malformed``, ``null_feature`` and
    ``scored``. With ``strict``, a line with a categorical level not seen in training is marked
    ``unseen_level`` instead of being scored, and the file's other valid lines get ``file_refused``.

    Unscored lines are written to ``rejected``, and each file's unseen levels to ``unseen_levels``.
    """
    spark = uploads.files.sparkSession
    line_keys = ["upload_id", "row_no"]
    model = ModelStore(spark, models_dir).load(model_name)
    features = model.encoding.features
    error_status = (
        when(~col("has_features"), "missing_columns")
        .when(col("malformed"), "malformed")
        .when(~all_not_null(features.numeric), "null_feature")
    )
    with scratch_folder(spark) as scratch:
        lines = stage(uploads.records().withColumn("status", error_status), scratch)
        lines_with_features = lines.where("has_features")
        observed_levels = levels.extract_levels(
            lines_with_features, features.categorical, *line_keys, "status"
        )
        # Safe to broadcast: the levels are part of the model, which is sent to every executor anyway.
        known_levels = model.encoding.known_levels(spark)
        unseen_levels = stage(
            observed_levels.join(
                broadcast(known_levels), list(levels.LEVEL_KEYS), "left_anti"
            ),
            scratch,
        )
        unseen_counts = unseen_levels.groupBy("upload_id", *levels.LEVEL_KEYS).agg(
            count("*").alias("n_lines")
        )
        write_table(unseen_counts, f"{output_dir}/unseen_levels")
        if strict:
            violations = unseen_levels.where("status IS NULL")
            for join_keys, status in (
                (line_keys, "unseen_level"),
                (["upload_id"], "file_refused"),
            ):
                status_updates = violations.select(
                    *join_keys, lit(status).alias("_status")
                ).distinct()
                lines = lines.join(stage(status_updates, scratch), join_keys, "left")
                lines = lines.withColumn("status", coalesce("status", "_status")).drop(
                    "_status"
                )

        rejected = write_table(
            lines.where("status IS NOT NULL"), f"{output_dir}/rejected"
        )
        scored = model.score(lines.where("status IS NULL")).withColumn(
            "status", lit("scored")
        )
        all_lines = scored.unionByName(rejected, allowMissingColumns=True)
        return write_table(
            all_lines.select(*line_keys, CUSTOMER_COL, "status", SCORE_COL),
            f"{output_dir}/scores",
        )


def explain(
    customers: DataFrame,
    models_dir: str,
    output_dir: str,
    model_name: str = FOREST,
    *,
    transactions: DataFrame | None = None,
) -> DataFrame:
    """Write feature ``importance``, then write and return per-customer feature ``contributions``."""
    spark = customers.sparkSession
    model_path = ModelStore(spark, models_dir).locate(model_name)
    model = OpenModel.load(spark, model_path)
    inputs = with_model_inputs(customers, transactions, model.encoding.features)
    contributions = explain_model(inputs, model, model_path)
    write_table(model.feature_importance(spark), f"{output_dir}/importance")
    return write_table(contributions, f"{output_dir}/contributions")
