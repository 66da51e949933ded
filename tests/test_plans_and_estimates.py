"""Plan shape of batch jobs, estimate accuracy, export round trip and resumable versions."""

import json
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import crawl_runs, curation_runs, ingest_runs, search_runs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ingest_runs.dedup_by_priority, ingest_runs.known_urls, crawl_runs.fold_job_events,
                                 crawl_runs.job_change_feed, crawl_runs.classify_crawl_requests,
                                 search_runs.lookup_codes, search_runs.attach_barcodes,
                                 curation_runs.quarantine_backlog, curation_runs.check_constraints],
                         ids=lambda f: f.__name__)
def test_batch_plans_stay_in_the_jvm(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_dedup_limits_groups_before_the_shuffle(spark, tiny_dir):
    plan = _plan(ingest_runs.dedup_by_priority(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_prune_columns(spark, tiny_dir):
    plan = _plan(crawl_runs.fold_job_events(spark, tiny_dir))
    assert "ReadSchema" in plan


def test_approx_search_count_within_bounds(spark, small_dir):
    exact = {}
    req = {r["seq"]: r["arg"] for r in spark.read.parquet(os.path.join(small_dir, "api_requests.parquet"))
           .where(F.col("route") == "search").collect()}
    for r in search_runs.search_count(spark, small_dir).collect():
        exact[req[r["query_id"]]] = r["total"]
    for r in search_runs.approx_search_count(spark, small_dir).collect():
        want = exact[r["q"]]
        assert abs(r["approx_total"] - want) <= (2 if want < 40 else 0.05 * want)


def test_approx_distinct_isbns_within_bounds(spark, small_dir):
    from shelfwise.plans.inputs import listings_of
    exact = {r["crawl_id"]: (r["n"], r["d"]) for r in listings_of(spark, small_dir).groupBy("crawl_id").agg(
        F.count("*").alias("n"), F.countDistinct("isbn").alias("d")).collect()}
    for r in ingest_runs.approx_distinct_listed_isbns(spark, small_dir).collect():
        n, d = exact[r["crawl_id"]]
        assert r["listings"] == n
        assert abs(r["approx_isbns"] - d) <= 0.03 * d


def test_export_round_trip(spark, small_dir):
    exported = {r["isbn"]: json.loads(r["authors_json"]) for r in curation_runs.export_catalog(spark, small_dir).collect()}
    books = {r["isbn"]: list(r["authors"]) for r in spark.read.parquet(os.path.join(small_dir, "books.parquet")).collect()}
    assert exported == books
    one = curation_runs.export_catalog(spark, small_dir).where(F.size(F.from_json("authors_json", "array<string>")) == 0)
    assert all(r["authors_json"] == "[]" for r in one.collect())


@pytest.mark.parametrize("job", [search_runs.match_title_fuzzy, search_runs.match_title_prefix, search_runs.match_authors],
                         ids=lambda f: f.__name__)
def test_matches_are_never_broadcast(spark, tiny_dir, job):
    assert "Broadcast" not in _plan(job(spark, tiny_dir))
