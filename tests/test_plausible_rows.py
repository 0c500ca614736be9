"""Tests for prefiltering a table with a Bloom filter before a join."""

from nearkin.operators.joins import bloom_prefilter


def test_bloom_prefilter_keeps_requested_keys_without_shuffling_table(
    tight_spark, capsys
):
    keys = tight_spark.range(-500, 500, 5).selectExpr("int(id) AS id")
    filtered_df = bloom_prefilter(
        tight_spark.range(-50_000, 50_000), keys.union(keys), "id"
    )
    filtered_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    ids = [row.id for row in filtered_df.collect()]
    assert set(ids) >= set(range(-500, 500, 5)) and len(set(ids)) == len(ids) < 210
