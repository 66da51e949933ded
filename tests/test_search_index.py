"""The refreshed title index against one built anew from the ingested books."""

from shelfwise.plans import ingest_runs, replay_runs
from tests import search_model as M


def test_refreshed_index_equals_a_new_one(spark, tiny_dir):
    want = {(piece, b["isbn"], len(M.trigrams(b["title"])))
            for b in ingest_runs.ingest_listings(spark, tiny_dir).collect() for piece in M.trigrams(b["title"])}
    got = replay_runs.refresh_search_index(spark, tiny_dir).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
