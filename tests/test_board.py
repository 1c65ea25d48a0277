"""The daily board refreshed in steps equals one full build. Posts come from the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsetags.operators.dedup import distinct_posts
from pulsetags.plans import board
from pulsetags.plans.common import archive, scorer, topics
from tests.conftest import normalise


def test_refreshing_in_steps_equals_one_build(spark, sf001, tmp_path, monkeypatch):
    posts = distinct_posts(archive(spark, sf001)).cache()
    rules = topics(spark, sf001), scorer(spark, sf001), 1
    whole = normalise(board.served_board(board.refresh_board(posts, *rules, str(tmp_path / "whole"))).collect())
    steps = str(tmp_path / "steps")
    late = F.col("post_id") % 97 == 0
    for part in (posts.where("created_at < '2026-03-12'").where(~late), posts.where(~late), posts):
        found = board.refresh_board(part, *rules, steps)
    assert whole and normalise(board.served_board(found).collect()) == whole
    scored = []
    monkeypatch.setattr(board, "day_facts", lambda *a: scored.append(a))
    assert normalise(board.served_board(board.refresh_board(posts, *rules, steps)).collect()) == whole and not scored
