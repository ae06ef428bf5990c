"""Jobs for data splitting, cross-validation folds, class weighting and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import imbalance, splits
from holdfast.operators.similar_rows import find_approx_neighbours
from holdfast.schema import CATEGORICALS, KEY, LABEL
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_labelled, read_predictions, spread


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 70/15/15 into train, validation and test sets, stratified by churn label."""
    return splits.split_stratified(_read_labels(spark, data_dir))


def kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five shuffled cross-validation folds, with and without stratification."""
    stratified_df = splits.assign_folds(
        _read_labels(spark, data_dir), "stratified_fold"
    )
    return splits.assign_folds(stratified_df, "plain_fold", stratified=False)


def shuffle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five independent stratified 15% holdout sets for repeated validation."""
    holdouts = splits.repeated_holdouts(_read_labels(spark, data_dir))
    return holdouts.select(KEY, "repeat_no", LABEL, "held_out")


def timeseries_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split served predictions into five expanding-window folds that never train on future data."""
    predictions = read_predictions(spark, data_dir, "scored_at")
    return splits.expanding_folds(predictions, ["scored_at", "prediction_id"]).drop(
        "scored_at"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class weights per customer to offset class imbalance."""
    labels = _read_labels(spark, data_dir)
    class_counts = imbalance.class_sizes(labels)
    return labels.withColumns(
        {
            "balanced_weight": imbalance.balanced_weight(class_counts),
            "positive_weight": imbalance.positive_weight(class_counts),
        }
    )


def smote(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balance the classes with SMOTE, interpolating between minority rows and their neighbours.

    Writes ``synthetic_rows``, and the union of real and synthetic rows to ``training_rows``.
    """
    training_df = read_labelled(spark, data_dir)
    return _write_resampled(training_df, imbalance.smote_rows(training_df), out_dir)


def adasyn(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Oversample the minority class with ADASYN, favouring rows with more majority neighbours.

    Writes ``synthetic_rows``, and the union of real and synthetic rows to ``training_rows``.
    """
    training_df = read_labelled(spark, data_dir)
    return _write_resampled(training_df, imbalance.adasyn_rows(training_df), out_dir)


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each churner's five approximate nearest neighbours among churners, on all features."""
    churners = imbalance.with_scaled_vector(
        read_labelled(spark, data_dir).filter(f"{LABEL} = 1")
    )
    vectors_df = spread(churners).withColumnRenamed(KEY, "id")
    neighbours = find_approx_neighbours(
        vectors_df, CATEGORICALS, imbalance.K_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", KEY)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled(spark, data_dir).select(KEY, LABEL)


def _write_resampled(
    training_df: DataFrame, synthetic_df: DataFrame, out_dir: str | None
) -> DataFrame:
    workspace = Workspace(training_df.sparkSession, out_dir)
    published_df = workspace.publish("synthetic_rows", synthetic_df)
    complete_df = imbalance.drop_incomplete_rows(training_df)
    workspace.publish(
        "training_rows", imbalance.with_synthetic_rows(complete_df, published_df)
    )
    return published_df
