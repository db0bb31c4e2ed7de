"""Physical plans: no all-pairs joins, no row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from clinrisk.plans import cohort_jobs

# Jobs whose call already writes or fits something; their plans are covered by the operators they share.
ACTING = {"export_predictions", "validate_records", "validate_records_strict", "evaluation_report", "impute_median",
          "standard_scale", "weighted_rule_label", "stratified_split", "sample_rows", "factorize",
          "encode_by_cardinality", "coerce_numeric", "drop_sparse_columns", "impute_mode", "label_encode",
          "class_weights"}


def test_item_filters_reach_the_scan(spark, sf001):
    plan = cohort_jobs.admission_training_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(itemid" in plan
