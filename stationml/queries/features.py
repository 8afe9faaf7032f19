"""Queries for train/test splitting and for feature assembly, scaling and statistics."""

from pyspark.sql import DataFrame, SparkSession

from stationml.operators import features, splitting
from stationml.queries import dataset
from stationml.schema import CLEAN_COLUMNS, LABEL, REPORT_KEY


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean rows with their hash bucket and 70/30 train/test assignment."""
    return splitting.with_split(dataset.clean_rows(spark, data_dir))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to cross-validation fold 0 or 1."""
    train_df = dataset.load_training_rows(spark, data_dir)
    return train_df.select(*CLEAN_COLUMNS, splitting.fold().alias("fold"))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, station count and temperature distribution of each split."""
    labels_df = dataset.clean_rows(spark, data_dir).select(*REPORT_KEY, LABEL)
    with splitting.cached_splits(labels_df) as (train_df, test_df):
        return splitting.describe_splits(train_df, test_df)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each clean row's twelve features into an ordered vector, alongside its label."""
    assembled_df = features.with_feature_vector(dataset.clean_rows(spark, data_dir))
    return assembled_df.select(*REPORT_KEY, LABEL, "features")


def feature_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range on the training set."""
    return features.describe_features(dataset.load_training_rows(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the features of all clean rows by their training set standard deviations."""
    clean_df = dataset.clean_rows(spark, data_dir)
    scaled_df = features.with_scaled_features(
        splitting.with_split(clean_df), splitting.get_training_set(clean_df)
    )
    return scaled_df.select(*REPORT_KEY, "split", LABEL, "scaled_features")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among temperature and the features on the training set."""
    return features.compute_correlations(dataset.load_training_rows(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's edges for 32 equal-frequency bins, as many as the tree models use."""
    return features.compute_bin_edges(dataset.load_training_rows(spark, data_dir))
