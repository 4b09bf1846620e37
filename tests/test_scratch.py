"""Scratch tables, and running aggregates that are built on them."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest

from feedtally.graph.communities import communities
from feedtally.graph.threads import threads
from feedtally.models.related_words import word_vectors
from feedtally.operators.running import with_preceding_max, with_preceding_sum
from feedtally.session import default_settings
from feedtally.sources.scratch import Scratch, materialize
from tests.support import make_df, rows


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_deletes_intermediate_tables_but_keeps_result(spark):
    with pytest.raises(RuntimeError, match="failed"), Scratch(spark) as scratch:
        first_df = scratch.table(spark.range(3))
        second_df = scratch.table(spark.range(4))
        result_df = materialize(second_df)
        scratch.release(first_df)
        assert (
            not get_first_input_file(first_df).exists()
            and get_first_input_file(second_df).exists()
        )
        with pytest.raises(KeyError):
            scratch.release(result_df)
        raise RuntimeError("failed")
    assert not get_first_input_file(second_df).exists() and result_df.count() == 4


@pytest.mark.parametrize(
    ("job", "schema", "values", "n_rows"),
    [
        (
            threads,
            "post_uri STRING, parent STRING",
            [("a", None), ("b", "a"), ("c", "b")],
            3,
        ),
        (
            communities,
            "a STRING, b STRING, weight BIGINT",
            [("a", "b", 1), ("b", "c", 2)],
            3,
        ),
        (word_vectors, "text STRING", [("red apple",), ("blue sky",)], 4),
    ],
)
def test_multi_step_job_cleans_up_intermediate_tables(
    spark, job, schema, values, n_rows
):
    scratch_dir = get_first_input_file(materialize(spark.range(1))).parents[1]
    existing_paths = set(scratch_dir.iterdir())
    result_df = job(make_df(spark, schema, values))
    assert set(scratch_dir.iterdir()) - existing_paths == {
        get_first_input_file(result_df).parent
    }
    assert result_df.count() == n_rows


def test_running_aggregates_carry_over_across_range_partitions(spark):
    values = [i * 37 % 101 for i in range(300)]
    hot_key_rows = [("hot", position, value) for position, value in enumerate(values)]
    df = make_df(
        spark,
        "name STRING, place INT, value INT",
        [("a", 0, 5), *hot_key_rows, ("z", 0, 5)],
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(spark, no_coalesce_conf), Scratch(spark) as scratch:
        running_sum_df = with_preceding_sum(
            scratch, df, "name", ["place"], "value", "total"
        )
        result_df = with_preceding_max(
            scratch, running_sum_df, "name", ["place"], "value", "most"
        )
        actual = rows(result_df.orderBy("name", "place"), "total", "most")
    expected_aggregates = zip(
        accumulate(values[:-1]), accumulate(values[:-1], max), strict=True
    )
    assert actual == [(0, None), (0, None), *expected_aggregates, (0, None)]
