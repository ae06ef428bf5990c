"""Feature engineering jobs that turn the customer snapshot into model inputs.

Transformations are fitted on labelled customers only, then applied to all customers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators import cleaning, features
from holdfast.operators.encoding import (
    Encoding,
    fit_vocabulary,
    label_encode,
    build_linear_matrix,
)
from holdfast.operators.preparation import Preprocessor
from holdfast.operators.quality import compute_fingerprints
from holdfast.operators.splits import SPLIT_RATIOS, split_stratified
from holdfast.schema import (
    DERIVED_FEATURES,
    FIELD_NAMES,
    INTERNET_SERVICES,
    KEY,
    LABEL,
    NUMERICS,
    PREPARED_FEATURES,
    PREPARED_CATEGORICALS,
    PREPARED_NUMERICS,
    SEED,
)
from holdfast.sources.store import Workspace
from holdfast.sources.tables import labelled, read_labelled, read_subscribers

INTERACTIONS = {
    "tenure_x_monthly": ("tenure", "monthlycharges"),
    "tenure_x_total": ("tenure", "totalcharges"),
    "monthly_x_total": ("monthlycharges", "totalcharges"),
    "contract_x_internet": ("contract", "internetservice"),
    "contract_x_payment": ("contract", "paymentmethod"),
    "internet_x_payment": ("internetservice", "paymentmethod"),
}


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip numeric features at 1.5 * IQR beyond the quartiles, and flag the clipped rows."""
    customers = read_subscribers(spark, data_dir)
    bounds = cleaning.fit_iqr_bounds(labelled(customers), NUMERICS)
    return cleaning.treat_outliers(customers.select(KEY, *NUMERICS), NUMERICS, bounds)


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customers with a numeric feature more than three standard deviations from its mean."""
    customers = read_subscribers(spark, data_dir)
    filtered_df = cleaning.filter_by_z_score(customers, NUMERICS, labelled(customers))
    return filtered_df.select(KEY, *(f"{name}_z" for name in NUMERICS))


def select_features(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = ("demographic", "account"),
) -> DataFrame:
    """Select feature groups by name, along with the key and the encoded target."""
    return features.select_feature_groups(read_subscribers(spark, data_dir), groups)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the average monthly charge, the tenure group, the add-on count and four flags."""
    return features.with_derived_features(read_subscribers(spark, data_dir)).select(
        KEY, *DERIVED_FEATURES
    )


def group_dependent_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the internet add-ons into one categorical, so "no internet" is encoded only once."""
    combined_df = features.combine_dependent_features(
        read_subscribers(spark, data_dir), "internet_bundle"
    )
    return combined_df.select(KEY, "internet_bundle", *INTERNET_SERVICES)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pairwise numeric products and crosses of contract, internet and payment method."""
    interactions_df = features.with_interactions(
        read_subscribers(spark, data_dir), INTERACTIONS
    )
    return interactions_df.select(KEY, *INTERACTIONS)


def scale_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, min-max and robust scaling to each numeric feature."""
    customers = read_subscribers(spark, data_dir)
    scalers = features.fit_scaling_exprs(labelled(customers), NUMERICS)
    records = (
        {
            "feature": sql.literal(name),
            **{f"{method}_scaled": expr for method, expr in exprs.items()},
        }
        for name, exprs in scalers.items()
    )
    return customers.selectExpr(KEY, sql.inline_records(records))


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations and flag features highly correlated with an earlier one."""
    derived_df = features.with_derived_features(read_subscribers(spark, data_dir))
    customers = features.with_interactions(derived_df, INTERACTIONS)
    return features.compute_pairwise_correlations(
        customers, [*PREPARED_NUMERICS, "tenure_x_monthly"]
    )


def linear_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the matrix for linear models: standardised numerics, flags and one-hot categories.

    Writes the fitted parameters to ``preparation`` and ``slots``, for use at scoring time.
    """
    customers = read_subscribers(spark, data_dir)
    preprocessor = Preprocessor.fit(labelled(customers))
    prepared = preprocessor.apply(customers)
    encoding = Encoding.fit(labelled(prepared))
    Workspace(spark, out_dir).publish_all(
        preparation=preprocessor.to_frame(spark), slots=encoding.slots_frame(spark)
    )
    return build_linear_matrix(prepared, encoding.slots, [KEY])


def tree_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the matrix for tree models: unscaled numerics and label-encoded categories.

    Unknown categories are encoded as -1. Writes the fitted parameters to ``preparation`` and
    ``vocabulary``, for use at scoring time.
    """
    customers = read_subscribers(spark, data_dir)
    preprocessor = Preprocessor.fit(labelled(customers))
    prepared = preprocessor.apply(customers)
    _, vocabulary = Workspace(spark, out_dir).publish_all(
        preparation=preprocessor.to_frame(spark),
        vocabulary=fit_vocabulary(labelled(prepared), PREPARED_CATEGORICALS),
    )
    return label_encode(
        prepared.select(KEY, *PREPARED_FEATURES), PREPARED_CATEGORICALS, vocabulary
    )


def build_training_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratios: Mapping[str, float] = SPLIT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled customers and preprocess all splits using training set statistics.

    Writes ``training_sets`` partitioned by split, ``features`` and ``target`` keyed by customer,
    the fitted ``preparation`` and the ``dataset_version``.
    """
    workspace = Workspace(spark, out_dir)
    customers = read_labelled(spark, data_dir)
    split_df = split_stratified(customers, ratios, seed)
    preprocessor = Preprocessor.fit(split_df.filter("data_split = 'train'"))
    prepared = preprocessor.apply(split_df).select(
        KEY, "data_split", LABEL, *PREPARED_FEATURES
    )
    published_df = workspace.publish(
        "training_sets", prepared, partition_by=["data_split"]
    )
    workspace.publish_all(
        features=published_df.select(KEY, *PREPARED_FEATURES),
        target=published_df.select(KEY, LABEL),
        preparation=preprocessor.to_frame(spark),
        dataset_version=compute_fingerprints(customers, FIELD_NAMES).withColumn(
            "seed", F.lit(seed)
        ),
    )
    return published_df
