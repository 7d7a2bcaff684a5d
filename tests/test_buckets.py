from pyspark.sql.functions import spark_partition_id

from sparecast.sources.buckets import Bucketing


def test_allocates_one_bucket_per_500k_rows(spark):
    assert (
        Bucketing.of(
            spark.range(6_000_000).selectExpr("id % 9973 AS key"), "key"
        ).buckets
        == 12
    )


def test_partition_sizes_stay_bounded_with_hot_key(spark):
    skewed_df = spark.range(6_000_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 9973) AS key"
    )
    bucketed_df = Bucketing.of(skewed_df, "key").deal(skewed_df, "id", lambda df, _: df)
    sizes = [
        size for _, size in bucketed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 6_000_000
    assert sum(sizes) / len(sizes) <= 500_000 and max(sizes) < 1_250_000
