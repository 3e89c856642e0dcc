"""Revisits against reference SQL."""

from __future__ import annotations

import os

import oracle
import pytest

from gridfleet.llm.captures import WEB_CAPTURES_SQL, find_payloads, web_captures


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_every_revisit_finds_its_response(spark, monkeypatch, table):
    monkeypatch.setattr(oracle, "TABLES", ["captures"])
    root = os.path.join(os.environ["TEST_DATA_DIR"], table)
    assert oracle.assert_matches(web_captures(spark, root), root, WEB_CAPTURES_SQL) > 0


def test_no_captures(spark, sf001):
    assert find_payloads(spark.read.parquet(f"{sf001}/captures.parquet").where("false")).count() == 0
