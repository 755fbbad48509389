"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is also learned from the labels. To avoid target leakage, training features use
out-of-fold lexicons, so the trees see lexicon hits as they will occur in unseen texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, xxhash64

from gallerypulse.llm.documents import unique_column_name
from gallerypulse.llm.lexicon import NUM_FOLDS, Lexicon, learn_lexicons
from gallerypulse.llm.toxicity_features import FEATURES, toxicity_features
from gallerypulse.llm.training import MAX_EXAMPLES, sample_labelled_texts
from gallerypulse.operators.frames import union_all
from gallerypulse.runtime import checkpoint

THRESHOLD = 0.7
_CALIBRATION_FOLD = 0
_MIN_CALIBRATION_EXAMPLES = 20
# Fixed partitioning of the bounded sample makes training reproducible on any cluster.
_TRAINING_PARTITIONS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated GBT model, or just `toxic_share` if no model could be trained."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = 10_000,
        num_trees: int = 12,
        max_depth: int = 3,
    ) -> ToxicityModel:
        """Train on at most `max_examples` of `labels` (`doc_id`, `label`), where 1 means toxic.

        A fifth of the texts is held out for calibration. If the holdout has fewer than 20 examples
        of either class, training and calibration both use all texts. With only one class, every
        score equals that label; with no labels, every score is 0.
        """
        sample_df = sample_labelled_texts(docs, labels, max_examples, NUM_FOLDS)
        is_holdout = col("fold") == _CALIBRATION_FOLD
        class_counts = (
            sample_df.groupBy("label").agg(count("*"), count_if(is_holdout)).collect()
        )
        if len(class_counts) < 2:
            return cls(float(class_counts[0].label) if class_counts else 0.0)
        (_, num_clean, num_clean_holdout), (_, num_toxic, num_toxic_holdout) = sorted(
            class_counts
        )
        toxic_share = num_toxic / (num_clean + num_toxic)

        *out_of_fold_lexicons, lexicon = learn_lexicons(
            sample_df, toxic_share, max_terms
        )
        train_df = calibration_df = _out_of_fold_features(
            sample_df, out_of_fold_lexicons
        )
        if min(num_clean_holdout, num_toxic_holdout) >= _MIN_CALIBRATION_EXAMPLES:
            train_df = train_df.filter(~is_holdout)
            calibration_df = calibration_df.filter(is_holdout)
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=0,
        )
        gbt_model = classifier.fit(train_df)
        isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1)
        predictions_df = gbt_model.transform(calibration_df).select(
            "label", "probability"
        )
        return cls(toxic_share, lexicon, gbt_model, isotonic.fit(predictions_df))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the toxicity probability as `output_col`. Null or blank text counts as zero words."""
        if self.trees is None:
            return docs.withColumn(output_col, lit(self.toxic_share))
        features_df = docs.select(
            struct("*").alias("doc"), _feature_vector(self.lexicon)
        )
        predictions_df = self.trees.transform(features_df).select("doc", "probability")
        probability_col = unique_column_name(docs, f"{output_col}_chance")
        calibrated_df = self.calibration.transform(predictions_df)
        scored_df = calibrated_df.select(
            "doc.*", col("prediction").alias(probability_col)
        )
        return scored_df.withColumn(output_col, col(probability_col)).drop(
            probability_col
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unmodified."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def _feature_vector(lexicon: Lexicon) -> Column:
    metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    return array_to_vector(toxicity_features(lexicon)).alias(
        "features", metadata=metadata
    )


def _out_of_fold_features(sample_df: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    features_df = union_all(
        sample_df.filter(col("fold") == fold).select(
            xxhash64("text").alias("order"), "fold", "label", _feature_vector(lexicon)
        )
        for fold, lexicon in enumerate(lexicons)
    )
    repartitioned_df = features_df.repartition(_TRAINING_PARTITIONS, "order")
    return checkpoint(repartitioned_df.sortWithinPartitions("order"))
