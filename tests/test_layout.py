"""Test the partitioning of training data."""

from pyspark.ml.linalg import Vectors

from tablewright.operators.learning.examples import repartition_for_training


def test_wide_feature_vectors_increase_partition_count(spark):
    def count_partitions(num_features):
        df = spark.createDataFrame(
            [(n, Vectors.sparse(num_features, {1: 1.0})) for n in range(2000)],
            ["id", "features"],
        )
        return repartition_for_training(
            df.withMetadata("features", {"ml_attr": {"num_attrs": num_features}}),
            ["id"],
        ).rdd.getNumPartitions()

    assert (count_partitions(10), count_partitions(160_000)) == (1, 5)
