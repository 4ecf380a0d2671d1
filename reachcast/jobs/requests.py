"""Bulk processing of logged scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, struct

from reachcast.frames import run_concurrently
from reachcast.models.store import FOREST, ModelStore
from reachcast.settings import SCORE_COL, FeatureConfig
from reachcast.sources import requests as payloads
from reachcast.sources.folders import safe_overwrite_writer, scratch_folder
from reachcast.sources.tables import write_table


def validate_requests(
    requests: DataFrame, output_dir: str, features: FeatureConfig = FeatureConfig()
) -> tuple[DataFrame, DataFrame]:
    """Parse each payload once. Write and return typed ``records`` and validation errors (``faults``).

    Rejected requests are quarantined in ``rejected``, with their payload.
    """
    spark = requests.sparkSession
    with scratch_folder(spark) as scratch:
        validated = payloads.stage_validated(requests, scratch, features=features)
        records, errors, _ = run_concurrently(
            spark,
            lambda: write_table(
                payloads.accepted_records(validated), f"{output_dir}/records"
            ),
            lambda: write_table(
                payloads.request_faults(validated), f"{output_dir}/faults"
            ),
            lambda: write_table(
                payloads.get_rejected_requests(validated), f"{output_dir}/rejected"
            ),
        )
    return records, errors


def score_batch_requests(
    requests: DataFrame, models_dir: str, output_dir: str, model_name: str = FOREST
) -> DataFrame:
    """Score each batch request and collect its probabilities in record order.

    Writes ``replies``, one line of JSON per accepted request, and quarantines the others in
    ``rejected``. Writes and returns ``answers``, with one row per request.
    """
    spark = requests.sparkSession
    model = ModelStore(spark, models_dir).load(model_name)
    features = model.encoding.features
    with scratch_folder(spark) as scratch:
        validated = payloads.stage_validated(
            requests, scratch, [payloads.BATCH_ENDPOINT], features
        )
        # collect_list is safe: a response is smaller than its request, which fit in a single value.
        ordered_scores = sort_array(collect_list(struct("record_no", SCORE_COL)))
        scored = (
            model.score(payloads.accepted_records(validated))
            .groupBy("request_id", lit(True).alias("accepted"))
            .agg(
                size(ordered_scores).alias("n_records"),
                ordered_scores[SCORE_COL].alias("probabilities"),
            )
        )
        rejected = validated.where(~col("accepted")).select("request_id", "accepted")
        all_requests = scored.unionByName(rejected, allowMissingColumns=True)
        results, _ = run_concurrently(
            spark,
            lambda: write_table(all_requests, f"{output_dir}/answers"),
            lambda: write_table(
                payloads.get_rejected_requests(validated), f"{output_dir}/rejected"
            ),
        )
    responses = results.where("accepted").select("request_id", "probabilities")
    safe_overwrite_writer(responses, f"{output_dir}/replies").json(
        f"{output_dir}/replies"
    )
    return results
