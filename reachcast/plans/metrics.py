"""Evaluation metrics for the scores logged by three earlier models on past campaigns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.jobs.monitor import monitor_drift
from reachcast.operators import metrics
from reachcast.sources.folders import new_shared_path
from reachcast.sources.tables import LOGGED_SCORE_COLS, read_table


def _read_evaluable_contacts(
    spark: SparkSession, data_dir: str, *score_cols: str
) -> DataFrame:
    return metrics.filter_evaluable_rows(
        read_table(spark, data_dir, "scored_contacts"), *score_cols
    )


# Filter NaN explicitly: DuckDB optimizes away range checks that Parquet statistics seem to satisfy.
_EVALUABLE_SQL = """
WITH used AS (
    SELECT *, {0} AS score FROM scored_contacts
    WHERE sent = 1 AND opened IN (0, 1) AND {0} BETWEEN 0 AND 1 AND NOT isnan({0})
)"""
# Compute AUC with the rank-sum formula, assigning tied rows their average rank.
_MID_RANK_SQL = """
rank() OVER (PARTITION BY {0} ORDER BY score) + (count(*) OVER (PARTITION BY {0}, score) - 1) / 2
    AS mid_rank"""
_AUC_SQL = """
count(*) FILTER (opened = 1) AS positives, count(*) FILTER (opened = 0) AS negatives,
(sum(mid_rank * opened) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
    AS roc_auc"""


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted class for every contact."""
    labels = [
        metrics.predicted_class(c).alias(c.replace("score", "label"))
        for c in LOGGED_SCORE_COLS
    ]
    return read_table(spark, data_dir, "scored_contacts").select("contact_id", *labels)


_LABEL_SQL = """
CASE WHEN {0}_score BETWEEN 0 AND 1 AND NOT isnan({0}_score) THEN ({0}_score > 0.5)::INT END
    AS {0}_label"""
PREDICT_LABEL_SQL = f"""
SELECT contact_id, {",".join(map(_LABEL_SQL.format, ("forest", "tuned", "boosted")))}
FROM scored_contacts
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the boosted score, which has very few ties."""
    return metrics.roc_auc(
        _read_evaluable_contacts(spark, data_dir, "boosted_score"), "boosted_score"
    )


ROC_AUC_SQL = f"""{_EVALUABLE_SQL.format("boosted_score")}
SELECT {_AUC_SQL} FROM (SELECT opened, {_MID_RANK_SQL.format("sent")} FROM used)
"""


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 in a single pass."""
    return metrics.approximate_auc(
        _read_evaluable_contacts(spark, data_dir), LOGGED_SCORE_COLS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve points for the boosted score."""
    return metrics.roc_curve(
        _read_evaluable_contacts(spark, data_dir, "boosted_score"), "boosted_score"
    )


ROC_CURVE_SQL = f"""{_EVALUABLE_SQL.format("boosted_score")}, steps AS (
    SELECT score, count(*) FILTER (opened = 0) AS negatives,
           count(*) FILTER (opened = 1) AS positives
    FROM used GROUP BY score
), kept AS (
    SELECT score AS threshold, sum(negatives) OVER falling::BIGINT AS false_positives,
           sum(positives) OVER falling::BIGINT AS true_positives
    FROM steps WINDOW falling AS (ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
         OR lead([negatives, positives]) OVER falling IS DISTINCT FROM [negatives, positives]
), points AS (
    SELECT row_number() OVER (ORDER BY threshold DESC) AS point_no, * FROM kept
    UNION ALL SELECT 0, NULL, 0, 0
)
SELECT *, false_positives / nullif(max(false_positives) OVER (), 0) AS fpr,
       true_positives / nullif(max(true_positives) OVER (), 0) AS tpr
FROM points
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts by actual and predicted class for the forest score."""
    return metrics.confusion_matrix(
        _read_evaluable_contacts(spark, data_dir, "forest_score"), "forest_score"
    )


CONFUSION_MATRIX_SQL = f"""{_EVALUABLE_SQL.format("forest_score")}
SELECT actual, predicted, count(score) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN used ON opened = actual AND (score > 0.5)::INT = predicted
GROUP BY actual, predicted
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for the forest score."""
    contacts = _read_evaluable_contacts(spark, data_dir, "forest_score")
    return metrics.classification_report(contacts, "forest_score")


CLASSIFICATION_REPORT_SQL = f"""{_EVALUABLE_SQL.format("forest_score")}, counts AS (
    SELECT label, (SELECT count(*) FROM used WHERE opened = label) AS n,
           (SELECT count(*) FROM used WHERE (score > 0.5)::INT = label) AS predictions,
           (SELECT count(*) FROM used WHERE opened = label AND (score > 0.5)::INT = label) AS hits
    FROM (VALUES (0), (1)) classes(label)
), measures AS (
    SELECT *, coalesce(hits / nullif(predictions, 0), 0) AS p,
           coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(n / nullif(sum(n) OVER (), 0), 0) AS weight
    FROM counts
)
SELECT 'class_' || label AS row_name, p AS precision_score, r AS recall_score, f AS f1_score,
       n AS support
FROM measures
UNION ALL SELECT 'accuracy', NULL, NULL, sum(r * weight), sum(n)::BIGINT FROM measures
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM measures
UNION ALL
SELECT 'weighted_avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(n)::BIGINT
FROM measures
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three models by exact AUC on the rows that all of them scored."""
    return metrics.compare_models(
        _read_evaluable_contacts(spark, data_dir, *LOGGED_SCORE_COLS), LOGGED_SCORE_COLS
    )


COMPARE_MODELS_SQL = f"""
WITH common AS (
    SELECT * FROM scored_contacts
    WHERE sent = 1 AND opened IN (0, 1) AND forest_score BETWEEN 0 AND 1
      AND tuned_score BETWEEN 0 AND 1 AND boosted_score BETWEEN 0 AND 1
      AND NOT isnan(forest_score) AND NOT isnan(tuned_score) AND NOT isnan(boosted_score)
), ranked AS (
    SELECT score_name, opened, {_MID_RANK_SQL.format("score_name")}
    FROM common UNPIVOT (score FOR score_name IN (forest_score, tuned_score, boosted_score))
), aucs AS (
    SELECT score_name, {_AUC_SQL}
    FROM (VALUES ('forest_score'), ('tuned_score'), ('boosted_score')) models(score_name)
    LEFT JOIN ranked USING (score_name) GROUP BY score_name
)
SELECT score_name, positives + negatives AS n_rows, positives, roc_auc,
       CASE WHEN roc_auc IS NOT NULL THEN rank() OVER (ORDER BY roc_auc DESC)::INT END AS auc_rank
FROM aucs
"""


def auc_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned score's exact AUC and the earliest scoring time for each campaign."""
    contacts = _read_evaluable_contacts(spark, data_dir, "tuned_score")
    start_times = contacts.groupBy("campaign_id").agg(
        F.min("scored_at").alias("first_scored_at")
    )
    return start_times.join(
        metrics.roc_auc(contacts, "tuned_score", ["campaign_id"]), "campaign_id"
    )


AUC_BY_CAMPAIGN_SQL = f"""{_EVALUABLE_SQL.format("tuned_score")}
SELECT campaign_id, min(scored_at) AS first_scored_at, {_AUC_SQL}
FROM (SELECT *, {_MID_RANK_SQL.format("campaign_id")} FROM used) GROUP BY campaign_id
"""


def drift_monitor_job(
    spark: SparkSession, data_dir: str, baseline_end: datetime = datetime(2024, 1, 29)
) -> DataFrame:
    """Report score drift from the first four weeks, AUC and alerts per model and week."""
    contacts = read_table(spark, data_dir, "scored_contacts")
    output_dir = new_shared_path(spark, "drift")
    return monitor_drift(
        contacts, LOGGED_SCORE_COLS, "contact_id", output_dir, baseline_end
    )


DRIFT_MONITOR_JOB_SQL = f"""
WITH used AS (
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start,
           scored_at < '2024-01-29' AS in_baseline
    FROM scored_contacts UNPIVOT (score FOR score_name IN ({", ".join(LOGGED_SCORE_COLS)}))
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
), edges AS (
    SELECT score_name, score AS edge
    FROM (SELECT *, row_number() OVER (PARTITION BY score_name ORDER BY score) AS place,
                 count(*) OVER (PARTITION BY score_name) AS m FROM used WHERE in_baseline)
    JOIN range(1, 10) deciles(k) ON place = (k * m + 9) // 10
), binned AS (
    SELECT *, (SELECT count(*) FROM edges e WHERE e.score_name = u.score_name AND edge < score)
               AS own_bin
    FROM used u
), actual AS (
    SELECT score_name, week_start, bin, count(*) AS scored_rows,
           greatest(avg((own_bin = bin)::INT), 0.0001) AS a
    FROM binned, range(10) bins(bin) GROUP BY ALL
), expected AS (
    SELECT score_name, bin, greatest(avg((own_bin = bin)::INT), 0.0001) AS b
    FROM binned, range(10) bins(bin) WHERE in_baseline GROUP BY ALL
), drift AS (
    SELECT score_name, week_start, scored_rows, sum((a - b) * ln(a / b)) AS psi
    FROM actual LEFT JOIN expected USING (score_name, bin) GROUP BY ALL
), quality AS (
    SELECT score_name, week_start, {_AUC_SQL}
    FROM (SELECT *, {_MID_RANK_SQL.format("score_name, week_start")}
          FROM used WHERE sent = 1 AND opened IN (0, 1))
    GROUP BY score_name, week_start
)
SELECT drift.*, roc_auc, coalesce(round(psi, 9) > 0.1::DOUBLE, false) AS drift_alert,
       coalesce(round(roc_auc, 9) < 0.76::DOUBLE, false) AS auc_alert
FROM drift LEFT JOIN quality USING (score_name, week_start)
"""
