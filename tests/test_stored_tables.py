"""Tables stored as folders, months without mart rows, unreadable records and unpriced plans."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recurwise import jobs, schemas
from recurwise.functions import trimmed_lower
from recurwise.functions.columns import pct_half_up
from recurwise.operators import billing
from recurwise.sources.tables import read_if_present
from recurwise.streaming import marts as stream_marts

STREAMS = {
    "streaming_mrr_daily": "mart_mrr_daily",
    "streaming_revenue_by_country": "mart_revenue_by_country",
    "streaming_daily_activity": "daily_activity",
}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def folders(spark, tiny_dir, tmp_path_factory):
    """The smallest tables, each rewritten as a folder of two part files."""
    out = tmp_path_factory.mktemp("folders")
    for name in ("users", "subscriptions", "payments", "plans", "cancellations", "charge_outcomes"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(2).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.mark.parametrize("stream", STREAMS)
def test_streams_read_tables_stored_as_folders(spark, folders, stream):
    assert rows(getattr(jobs, stream)(spark, folders)) == rows(getattr(jobs, STREAMS[stream])(spark, folders))


def test_outcome_stream_reads_files_and_folders_alike(spark, folders, tiny_dir):
    of_folder, of_file = (jobs.streaming_charge_outcome_ingest(spark, d) for d in (folders, tiny_dir))
    assert of_folder.count() == of_file.count() > 0


def test_month_of_unknown_subscriptions_has_no_rows_and_no_error(spark, tmp_path):
    payment = (1, 99, 500, dt.date(2026, 1, 5), "success", False, dt.datetime(2026, 1, 5))
    types = {f.name: f.dataType for f in schemas.PAYMENTS.fields}
    values = dict(zip(("payment_id", "subscription_id", "amount", "payment_date", "status", "is_refund", "created_at"), payment, strict=True))
    payments = spark.range(1).select(*(F.lit(values.get(n)).cast(t).alias(n) for n, t in types.items()))
    subscriptions = spark.createDataFrame([], schemas.SUBSCRIPTIONS)
    payments.write.parquet(f"{tmp_path}/payments")
    stream = stream_marts.file_stream(spark, f"{tmp_path}/payments", "payments")
    stream_marts.start_mrr_daily(spark, stream, subscriptions, f"{tmp_path}/state").awaitTermination()
    assert stream_marts.read_mrr_daily(spark, f"{tmp_path}/state").collect() == []


def test_only_a_missing_path_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none", "day date") is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        read_if_present(spark, str(broken), "day date").collect()


def test_unpriced_plan_fails_even_a_count(spark):
    charges = spark.createDataFrame([(1, "Gold")], "subscription_id long, plan_type string")
    prices = spark.createDataFrame([("Pro", 5)], "plan_type string, monthly_price long")
    with pytest.raises(PySparkException, match="no price for plan: Gold"):
        billing.price_charges(charges, prices).count()


def test_any_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\tRefunded \n",), (None,)], "s string")
    assert [r[0] for r in df.select(trimmed_lower("s")).collect()] == ["refunded", None]


def test_percentages_of_very_large_sums(spark):
    df = spark.createDataFrame([(10**17, 3 * 10**17), (-(10**17), 3 * 10**17)], "a long, b long")
    assert [r[0] for r in df.select(pct_half_up("a", "b", 2)).collect()] == [33.33, -33.33]
