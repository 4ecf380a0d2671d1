"""Build send lists from the top-scoring customers and report their revenue, cost and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from reachcast.functions.money import money_columns
from reachcast.jobs.predict import predict
from reachcast.models.store import FOREST
from reachcast.operators.targeting import SELECTED, Selection, compute_audience_outcome
from reachcast.settings import CUSTOMER_COL, LABEL_COL, SCORE_COL, EconomicsConfig
from reachcast.sources.csv_files import CSV_ERROR_COL
from reachcast.sources.tables import write_table


def build_audience(
    customers_df: DataFrame,
    models_dir: str,
    output_dir: str,
    fraction: float = 0.3,
    economics: EconomicsConfig = EconomicsConfig(),
    model_name: str = FOREST,
    *,
    transactions: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the send list for the next campaign.

    In addition to the outputs of :func:`predict`, writes and returns ``audience`` (each selected
    customer's columns, score, rank and ``expected_profit``) and writes a one-row ``totals`` table.
    """
    selection = Selection(fraction=fraction)
    scored_df = predict(
        customers_df,
        models_dir,
        output_dir,
        model_name,
        transactions=transactions,
        strict=strict,
    ).drop("rejected", CSV_ERROR_COL)
    expected_profit = money_columns(lit(1), col(SCORE_COL), economics)["profit"]
    selected_df = selection.audience(scored_df).withColumn(
        "expected_profit", expected_profit
    )
    audience_df = write_table(selected_df, f"{output_dir}/audience")

    sends = count("*")
    expected_opens = zeroifnull(F.sum(SCORE_COL))
    totals_df = audience_df.agg(
        sends.alias("sends"), expected_opens.alias("expected_opens")
    )
    financial_cols = money_columns(col("sends"), col("expected_opens"), economics)
    write_table(totals_df.withColumns(financial_cols), f"{output_dir}/totals")
    return audience_df


def report_audience(
    scored_df: DataFrame,
    output_dir: str,
    score_col: str = SCORE_COL,
    key_col: str = CUSTOMER_COL,
    fraction: float = 0.3,
    economics: EconomicsConfig = EconomicsConfig(),
) -> DataFrame:
    """Write the ``audience`` and ``report`` tables for already scored data and return the report.

    The report contains sends, opens captured, revenue, cost and profit. If the input has no label
    column, the financial metrics are estimated from the scores.
    """
    selection = Selection(score_col, key_col, fraction)
    audience_df = write_table(selection.audience(scored_df), f"{output_dir}/audience")

    # Use the audience's maximum sort key as the selection cutoff to avoid a second sort.
    sort_key = struct(*selection.order)
    is_selected = coalesce(
        sort_key <= audience_df.agg(F.max(sort_key)).scalar(), lit(False)
    )
    flagged_df = selection.candidates(scored_df).withColumn(SELECTED, is_selected)
    is_unlabelled = LABEL_COL not in scored_df.columns
    if is_unlabelled:
        flagged_df = flagged_df.withColumn(LABEL_COL, lit(None).cast("int"))
    report_df = compute_audience_outcome(
        flagged_df, selection, economics, estimate_unlabelled=is_unlabelled
    )
    return write_table(report_df, f"{output_dir}/report")
