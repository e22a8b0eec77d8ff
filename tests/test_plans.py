"""Plan shape: pushed-down scans, no Cartesian products, partial top-k before the shuffle."""

import pytest

from reelrank.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["enrich_ratings", "balanced_split", "user_error_report", "top_predicted", "predict_knn",
     "recommend_knn_weighted", "recommend_saved_model", "request_serving_job"],
)
def test_no_cartesian_product(spark, data_dir, name):
    text = plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_valid_rating_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    text = plan(queries.enrich_ratings(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(user_id,0)" in text and "LessThanOrEqual(rating,5.0)" in text


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    df = queries.top_predicted(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_reports_use_no_python_udf(spark, data_dir):
    for name in ["error_report", "user_report_page", "predictions_by_error", "sparsity"]:
        text = plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
