from shelfwork.operators import joins


def test_partition_count_scales_with_source_table_size(spark):
    large_df = spark.range(100 * joins.STORED_BYTES_PER_TASK // 8)
    assert joins.partition_count(spark.range(10)) == 8
    assert joins.partition_count(large_df.join(large_df.filter("id > 5"), "id")) == 200
