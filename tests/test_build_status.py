"""A build records its status from the check report and fails only on error-level tests."""

import pytest

from tripmart.plans import jobs

SCHEMA = ("model string, column_name string, check_name string, failures long, "
          "severity string, status string")


def test_warnings_do_not_fail_a_build(spark, warehouse):
    report = spark.createDataFrame(
        [("stg_yellow_trips", "unique_row_id", "unique", 3, "warn", "warn"),
         ("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", 0, "error",
          "pass")], SCHEMA)
    status = jobs._finish(warehouse, report, fail_on_error=True).first()
    assert (status.status, status.error_tests, status.warn_tests) == ("succeeded", 0, 1)


def test_error_marks_the_build_failed_after_writing(spark, warehouse):
    report = spark.createDataFrame(
        [("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", 2, "error",
          "error")], SCHEMA)
    assert jobs._finish(warehouse, report, fail_on_error=False).first().status == "failed"
    with pytest.raises(jobs.BuildFailed):
        jobs._finish(warehouse, report, fail_on_error=True)
    assert warehouse.read("build_status").first().status == "failed"
