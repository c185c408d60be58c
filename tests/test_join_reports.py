"""Reports that follow from the joins, against plain computations over the decoded topics."""

import math

import pytest

from conftest import data_dir
from dimflow.plans import prepare


def test_enriching_what_was_published_gives_the_canonical_join(spark):
    folder = data_dir("sf0.001")
    rows = prepare.reconcile_enriched_to_canonical(spark, folder).collect()
    expected = prepare.split_dump(spark.read.parquet(f"{folder}/metric_dump.parquet")).joined.count()
    assert sorted(r.mode for r in rows) == ["buffered", "left"]
    assert expected and all((r.canonical_rows, r.enriched_rows, r.missing, r.extra) == (expected, expected, 0, 0) for r in rows)
