import math

import pytest
from pyspark.sql.functions import col, lit

from reachcast.frames import create_local_df
from reachcast.functions.significance import chi_square_tail
from reachcast.jobs.audience import report_audience
from reachcast.operators.targeting import Selection
from reachcast.plans import targeting
from reachcast.settings import EconomicsConfig
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows, to_pandas


def rank_contacts_by_score(data_dir, score_col="forest_score"):
    contacts = read_rows(data_dir, "scored_contacts")
    valid_contacts = [
        c for c in contacts if c[score_col] is not None and 0 <= c[score_col] <= 1
    ]
    return sorted(valid_contacts, key=lambda c: (-c[score_col], c["contact_id"]))


def opens(contacts):
    return sum(contact["opened"] == 1 for contact in contacts)


def assert_near(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 1


def assert_arms(row, contacts):
    n = len(contacts)
    assert (row.model_size, row.control_size) == (math.floor(0.3 * n), round(0.3 * n))
    assert row.model_opens == opens(contacts[: row.model_size])
    assert_near(row.control_opens, row.control_size * opens(contacts) / max(n, 1))
    assert_near(row.overlap_rows, row.control_size * row.model_size / max(n, 1))
    lift = row.model_opens / row.control_opens - 1 if row.control_opens else None
    arm_counts = row.control_size, row.control_opens, row.model_size, row.model_opens
    assert_same_rows([row[-4:]], [(lift, *brute_force.chi_square(*arm_counts))])


@pytest.fixture
def ten(spark):
    scores = [0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
    rows = zip(range(1, 11), scores, [1, 1, 0, 1, 0, 1, 0, 0, 0, 0], strict=True)
    return create_local_df(
        spark, rows, "customer_id bigint, pred_open_prob double, opened int"
    )


@pytest.mark.parametrize(
    ("n_rows", "fraction", "size"), [(180, 0.35, 62), (3, 0.3, 0), (7, 1, 7)]
)
def test_audience_selection_breaks_score_ties_by_key(spark, n_rows, fraction, size):
    df = spark.range(n_rows).select("id", lit(0.5).alias("score"))
    audience_df = Selection("score", "id", fraction).audience(df)
    assert_same_rows(
        audience_df.collect(), [(key, 0.5, key + 1) for key in range(size)]
    )


def test_report_counts_opens_or_estimates_them_without_labels(spark, ten, tmp_path):
    report = report_audience(ten, str(tmp_path)).first()
    assert (report.capture_rate, report.profit) == pytest.approx((0.5, 19.85))
    members = spark.read.parquet(f"{tmp_path}/audience").collect()
    assert sorted(member.customer_id for member in members) == [1, 2, 3]
    config = EconomicsConfig(cost_per_send=1, conversion_rate=0.5, order_value=10)
    estimate_df = report_audience(
        ten.drop("opened"), str(tmp_path), fraction=0.2, economics=config
    )
    assert estimate_df.first().profit == pytest.approx(1.7 * 5 - 2)


def test_chi_square_tail_is_accurate_from_zero_to_underflow(spark):
    statistics = [0.0, 1e12, *(10 ** (step / 40) for step in range(-800, 126))]
    df = create_local_df(spark, zip(statistics), "statistic double")
    for statistic, p_value in df.select(
        "statistic", chi_square_tail(col("statistic"))
    ).collect():
        assert p_value == pytest.approx(
            math.erfc(math.sqrt(statistic / 2)), rel=1e-12, abs=0
        )
