"""Decoding and constraint rules, each on rows made up to break it."""

import pytest
from pyspark.sql import types as T

from shelfwise import schemas as S
from shelfwise.operators import curation, events


def _table(spark, rows, schema):
    """Rows as read from files, where any column may be null."""
    return spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType) for f in schema]))


@pytest.mark.parametrize("tail", ["] {}", "] junk }", ", {}", "}", "] ]"])
def test_text_after_the_object_is_rejected(spark, tail):
    # Deliberately corrupted message made up for the test.
    value = '{"type":"heartbeat","crawlId":1}'
    raw = _table(spark, [(1, None, value), (2, None, value + tail)], S.CRAWL_EVENTS)
    good, bad = events.decode_events(raw)
    assert [r["seq"] for r in good.collect()] == [1]
    assert [(r["seq"], r["reason"]) for r in bad.collect()] == [(2, "not_json")]


def test_each_null_column_is_a_violation(spark):
    tables = {name: _table(spark, [], S.TABLES[name]) for name in curation.REQUIRED}
    tables["sources"] = _table(spark, [("shop", 1, True)], S.TABLES["sources"])
    tables["books"] = _table(spark, [("1", None, None, "u", "shop"), ("2", "t", [], "u", "shop"),
                                             ("2", "t", [], "u", "other")], S.TABLES["books"])
    found = sorted(map(tuple, curation.check_constraints(tables).collect()))
    assert found == [("books", "duplicate_key", "2"), ("books", "missing_parent", "2"),
                     ("books", "not_null", "1"), ("books", "not_null", "1")]


def test_each_message_is_parsed_once(spark):
    raw = _table(spark, [(1, None, '{"type":"heartbeat","crawlId":1}')], S.CRAWL_EVENTS)
    for part in events.decode_events(raw):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") + plan.count("parse_json") == 1
