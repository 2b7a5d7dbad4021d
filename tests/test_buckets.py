"""Bucketed and chunked code paths, forced to many buckets on small data, against reference SQL."""

from pyspark.sql import functions as F

from caisse.operators import baskets, topic_checks
from caisse.sources import tables
from caisse.testing import compare


def test_offset_gaps_across_many_buckets(spark, sf001):
    for bucket in (3, 7, 64):
        gaps = topic_checks.offset_gaps(tables.messages(spark, sf001), bucket=bucket)
        assert compare(gaps, sf001, topic_checks.OFFSET_GAPS_SQL) == []


def test_consumer_lag_over_many_offset_buckets(spark, sf001):
    for bucket in (5, 100):
        lag = topic_checks.consumer_lag(tables.consumer_commits(spark, sf001), tables.messages(spark, sf001), bucket)
        assert compare(lag, sf001, topic_checks.CONSUMER_LAG_SQL) == []


def test_product_pairs_with_tiny_chunks(spark, sf001):
    clean = tables.clean(spark, sf001)
    sizes = baskets.basket_items(clean).groupBy(*baskets.BASKET).count()
    assert sizes.where(F.col("count") > 4).count() > 0
    for chunk in (1, 2, 4):
        assert compare(baskets.product_affinity(clean, chunk), sf001, baskets.PRODUCT_AFFINITY_SQL) == []


def test_frequent_sets_with_tiny_chunks(spark, sf001):
    clean = tables.clean(spark, sf001)
    assert compare(baskets.frequent_product_sets(clean, chunk=2), sf001, baskets.FREQUENT_PRODUCT_SETS_SQL) == []
