from nearkin.llm.sparse_join import split_by_bloom_filter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["id"])
    assert unmatched_df.filter("id % 20 = 0").isEmpty()
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 1500


def test_saturated_bloom_filter_passes_all_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(2000), spark.range(1000), ["id"], max_words=1
    )
    assert (candidates_df.count(), unmatched_df.count()) == (2000, 0)
