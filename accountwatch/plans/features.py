"""Queries for feature engineering, rule-based scoring, dataset splits and preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwatch.functions.features import DERIVED_FEATURES, NUMERIC_FEATURES
from accountwatch.jobs import prepare
from accountwatch.models import preprocessing
from accountwatch.models.registry import Registry
from accountwatch.models.vectors import term_vector
from accountwatch.operators import profile, rules, splits
from accountwatch.operators.features import add_features
from accountwatch.schema import ID, LABEL
from accountwatch.sources.readers import read_table, table_path
from accountwatch.sources.workspace import checkpoint, new_scratch_path
from accountwatch.sources.writers import write_table


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine support, spend, renewal and experience features for each batch row."""
    return add_features(read_table(spark, data_dir, "scoring_batches")).select(
        "row_id", *DERIVED_FEATURES
    )


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based risk score for each batch row."""
    return rules.add_rule_score(read_table(spark, data_dir, "scoring_batches")).select(
        "row_id", "rule_score"
    )


def rule_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the top 20% of batch rows by rule score as high risk and convert each score to a probability."""
    return rules.add_rule_label(checkpoint(rule_risk_score(spark, data_dir)))


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the labelled accounts exactly 60/20/20, stratified by risk label."""
    output = output or new_scratch_path(spark, "splits")
    split_df = prepare.split_snapshot(
        spark, table_path(data_dir, "account_snapshots"), output
    )
    return split_df.select(ID, LABEL, "split")


def stable_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by a hash of the account ID so that assignments stay stable as the snapshot grows."""
    return splits.hash_split(read_table(spark, data_dir, "account_snapshots")).select(
        ID, "bucket", "split"
    )


def numeric_fit_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the snapshot's median, mean and standard deviation for numeric imputation and scaling."""
    output = output or new_scratch_path(spark, "preprocessing")
    statistics_df = preprocessing.numeric_statistics(
        read_table(spark, data_dir, "account_snapshots")
    )
    return write_table(statistics_df, output, preprocessing.STATISTICS_TABLE)


def category_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the snapshot's categories with one-hot indices, marking each input's null fill value."""
    output = output or new_scratch_path(spark, "preprocessing")
    vocabulary_df = preprocessing.vocabulary(
        read_table(spark, data_dir, "account_snapshots")
    )
    return write_table(vocabulary_df, output, preprocessing.VOCABULARY_TABLE)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the 23 numeric features of each batch row using the snapshot's statistics."""
    statistics_df = preprocessing.numeric_statistics(
        read_table(spark, data_dir, "account_snapshots")
    )
    terms = preprocessing.numeric_terms(statistics_df.toArrow())
    return preprocessing.scale_features(
        read_table(spark, data_dir, "scoring_batches"), terms, ["row_id"]
    )


def onehot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical inputs of each batch row using the snapshot's vocabulary."""
    vocabulary_df = preprocessing.vocabulary(
        read_table(spark, data_dir, "account_snapshots")
    )
    return preprocessing.encode_categories(
        read_table(spark, data_dir, "scoring_batches"), vocabulary_df, ["row_id"]
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production model's feature vector for each batch row."""
    model = Registry(spark, data_dir).production()
    return add_features(read_table(spark, data_dir, "scoring_batches")).select(
        "row_id",
        F.lit(model.version).cast("bigint").alias("model_version"),
        term_vector(model.terms).alias("features"),
    )


def feature_prep_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build feature vectors for all three snapshot splits, with preprocessing fitted on the train split."""
    output = output or new_scratch_path(spark, "features")
    return prepare.prepare_features(
        spark, table_path(data_dir, "account_snapshots"), output
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of the snapshot's 23 numeric features in a single pass."""
    return profile.compute_approx_deciles(
        add_features(read_table(spark, data_dir, "account_snapshots")), NUMERIC_FEATURES
    )
