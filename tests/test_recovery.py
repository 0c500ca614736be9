"""Tests that streams and incremental tables give the same results after a mid-batch failure or a batch replay."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from nearkin.jobs import maintain
from nearkin.jobs.maintain import LatestRatings, SimilarProducts
from nearkin.operators.ratings import is_valid
from nearkin.operators.set_join import similar_sets
from nearkin.operators.sets import audiences
from nearkin.plans import common_sql, preparation_sql, streams, streams_sql, vectors
from nearkin.recommend.item_based import ItemModel
from nearkin.sources.shop import ShopDataset
from nearkin.sources.versions import get_current_version_path
from nearkin.streaming.landing import split_into_batches, replay_as_stream
from nearkin.streaming.ratings import (
    MinHashSignatures,
    RatingIngest,
    RatingMeans,
    SimilarProductFeed,
    TrainingFeed,
)
from nearkin.streaming.serving import DailyError, ItemScoring, QuerySearch
from tests.compare import assert_same_rows, create_dataframe, collect_rows, run_sql
from tests.shops import HOT_ITEM_IDS

# Job class -> (factory for extra constructor arguments, source table, reference SQL for the expected result).
JOBS = {
    RatingIngest: (lambda shop: [], "rating_lines", streams_sql.INGEST_COUNTS),
    TrainingFeed: (
        lambda shop: [shop.heldout()],
        "ratings",
        streams_sql.TRAINING_TRIPLES,
    ),
    RatingMeans: (lambda shop: [], "ratings", streams_sql.RATING_MEANS),
    MinHashSignatures: (
        lambda shop: [shop.hash_family()],
        "ratings",
        streams_sql.MINHASH_SIGNATURES,
    ),
    SimilarProductFeed: (lambda shop: [], "ratings", streams_sql.JACCARD_PAIRS),
    QuerySearch: (
        lambda shop: [shop.catalog(), shop.hyperplanes()],
        "query_vectors",
        streams_sql.RERANKED_MATCHES,
    ),
    ItemScoring: (
        lambda shop: [ItemModel.fit(shop.valid_ratings())],
        "heldout_ratings",
        streams_sql.REQUESTED_PREDICTIONS,
    ),
    DailyError: (lambda shop: [shop.heldout()], "score_log", streams_sql.DAILY_ERRORS),
}


def stop_and_resume(job_class, shop: ShopDataset, folder: str):
    """Fail the job after the second batch is written but before Spark commits it, then restart to replay that batch."""

    class FailingJob(job_class):
        def store(self, batch, batch_no):
            super().store(batch, batch_no)
            if batch_no == 1:
                raise InterruptedError("stopped on purpose")

    build_args, table_name, _ = JOBS[job_class]
    job_args = build_args(shop)
    stream = replay_as_stream(shop.table(table_name))
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        FailingJob(shop.spark, folder, *job_args).catch_up(stream)
    return job_class(shop.spark, folder, *job_args).catch_up(stream)


@pytest.fixture(scope="module")
def resumed(spark, odd_shop, tmp_path_factory, pool):
    shop = ShopDataset(spark, odd_shop)
    return {
        job: pool.submit(
            stop_and_resume, job, shop, str(tmp_path_factory.mktemp("stream"))
        )
        for job in JOBS
    }


@pytest.mark.parametrize("job_class", JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(resumed, odd_shop, job_class):
    assert_same_rows(resumed[job_class].result(), run_sql(JOBS[job_class][2], odd_shop))


def test_latest_ratings_merge_is_idempotent_and_order_independent(
    spark, odd_shop, tmp_path
):
    ratings = ShopDataset(spark, odd_shop).table("ratings")
    latest = LatestRatings(spark, str(tmp_path))
    batches = split_into_batches(ratings, 4)
    for batch_no in (2, 0, 3, 2, 1):
        latest.merge(batches[batch_no], batch_no)
    assert_same_rows(
        latest.table.read(), run_sql(preparation_sql.LATEST_RATINGS, odd_shop)
    )
    assert latest.rejected.read().count() == ratings.filter(~is_valid()).count() > 0


def test_refresh_recovers_from_failure_between_table_writes_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def create_interactions(*rows):
        return create_dataframe(spark, "user_id bigint, item_id bigint", rows)

    def fail_merge(*args):
        raise InterruptedError

    products = SimilarProducts(spark, str(tmp_path))
    products.refresh(
        create_interactions((1, 10), (1, 11), (2, 20), (2, 21), (3, 30), (3, 31)), 0
    )
    second_batch = create_interactions(
        (4, 10), (5, 10), (6, 20), (6, 21), (7, 40), (7, 41)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(products.pairs, "merge", fail_merge)
        products.refresh(second_batch, 1)
    assert products.pairs.read().count() == 3

    assert sorted(collect_rows(products.refresh(second_batch, 1))) == [
        (10, 11, "removed", 1, None),
        (40, 41, "added", None, 1),
    ]
    assert collect_rows(products.refresh(second_batch, 2)) == []
    assert sorted(collect_rows(products.pairs.read())) == [
        (20, 21, 2, 1),
        (30, 31, 1, 1),
        (40, 41, 1, 1),
    ]


def test_small_batch_with_hot_item_rejoins_few_rows(
    spark, medium_shop, tmp_path, monkeypatch
):
    ratings = ShopDataset(spark, medium_shop).valid_ratings()
    is_new = "pmod(xxhash64(user_id, item_id), 500) = 0"
    assert not ratings.filter(is_new).filter(f"item_id = {HOT_ITEM_IDS[0]}").isEmpty()
    products = SimilarProducts(spark, str(tmp_path))
    join_input_counts = []

    def similar_sets_spy(sets, *args):
        join_input_counts.append(sets.members.count())
        return similar_sets(sets, *args)

    monkeypatch.setattr(maintain, "similar_sets", similar_sets_spy)
    products.refresh(ratings.filter(f"NOT {is_new}"), 0)
    assert not products.refresh(ratings.filter(is_new), 1).isEmpty()
    assert join_input_counts[1] < 0.1 * join_input_counts[0]
    recomputed_pairs = similar_sets(audiences(ratings)).select(
        "id_a", "id_b", "n_common", "similarity"
    )
    assert_same_rows(
        products.pairs.read(), recomputed_pairs.toDF(*products.pairs.columns)
    )


@pytest.mark.parametrize(
    "query", [vectors.exact_cosine_join, vectors.hyperplane_signatures]
)
def test_invalid_catalog_vectors_are_counted_and_quarantined(
    spark, odd_shop, tmp_path, query
):
    invalid_ids_sql = f"WITH {common_sql.ITEM_VECTORS} SELECT item_id FROM item_vectors EXCEPT SELECT id FROM items"
    expected = run_sql(invalid_ids_sql, odd_shop)
    query(spark, odd_shop, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(
            f"{get_current_version_path(spark, str(tmp_path))}/unusable"
        ).select("item_id"),
        expected,
    )
    assert (
        json.loads(next(tmp_path.glob("*/report.json")).read_text())["unusable_vectors"]
        == len(expected)
        > 0
    )


def test_invalid_queries_are_quarantined_in_output_dir(spark, odd_shop, tmp_path):
    invalid_ids_sql = f"WITH {common_sql.QUERY_VECTORS} SELECT query_id FROM query_vectors EXCEPT SELECT id FROM queries"
    streams.stream_query_search(spark, odd_shop, str(tmp_path))
    assert len(run_sql(invalid_ids_sql, odd_shop)) > 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unusable/*").select("query_id"),
        run_sql(invalid_ids_sql, odd_shop),
    )
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
