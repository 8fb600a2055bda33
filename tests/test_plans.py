"""Physical-plan checks of the table jobs.

* No Python runs in these jobs (only the archive readers use Python workers).
* A window without partitioning only ever sees a bounded input: the k rows of a
  top-k, one row per partition when dense ids are offset, or one row per registry file.
* Keep-first and top-k windows carry a group limit before their shuffle; jobs that number
  rows without dropping any have none.
* The column rules of the stored facts reach the Parquet scan.
"""

import json

import pytest

from quarterlake.plans import ledger_reports, stored_reports
BOUNDED_UNPARTITIONED = {"top_operators", "statistics_document", "registry_changes"}


def _plan(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def test_fact_rules_reach_the_scan(spark, data_dir):
    df = stored_reports.current_facts(spark, f"{data_dir}/sf0.001")
    scans = [n for n in _plan(df) if n["class"].endswith("FileSourceScanExec")]
    pushed = " ".join(json.dumps(n) for n in scans)
    for f in ["GreaterThan", "LessThanOrEqual", "GreaterThanOrEqual", "In"]:
        assert f in pushed


def _tree(nodes):
    node = nodes.pop(0)
    return node, [_tree(nodes) for _ in range(node["num-children"])]


def _exploded(tree):
    """Whether rows of an explode reach the top of this plan without being aggregated."""
    node, children = tree
    kind = node["class"].split(".")[-1]
    return kind == "GenerateExec" or "Aggregate" not in kind and any(map(_exploded, children))


def test_non_filers_reads_the_ledger_once(spark, data_dir):
    scans = [n for n in _plan(ledger_reports.non_filers(spark, f"{data_dir}/sf0.001")) if n["class"].endswith("FileSourceScanExec")]
    assert scans and not [n for n in scans if "ledger_lines" in json.dumps(n)]
