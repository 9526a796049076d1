"""Predict a book's section from its title, so records with invalid category ids can be counted.

The model is complement naive Bayes (Rennie et al., 2003) on title tokens, which handles
imbalanced classes well. Feature hashing fixes the model size and avoids building a vocabulary.
Inference requires no shuffle.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, RegexTokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count_if, get, lit, right

from tallyhouse.functions.category_ids import section_of
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.leaders import top_k
from tallyhouse.sources.tables import read_books
from tallyhouse.storage.scratch import materialize

# Books whose id ends in one of these digits are held out from training for evaluation.
HOLDOUT_SUFFIXES = ("0", "5")

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Section codes have two digits, which bounds the model size at about 50 MB.
MAX_SECTIONS = 100
NUM_HASH_FEATURES = 2**16


def predict_sections(books: DataFrame) -> DataFrame:
    """Return ``predicted_section`` for each record that is held out or has no ``section``.

    The prediction is null only if the training set is empty.
    """
    return _predict(_prepare_titles(books))


def compute_section_totals(books: DataFrame) -> DataFrame:
    """Count records per section: ``cnt`` by category id, plus ``n_suggested`` by prediction.

    ``hit_rate`` is the holdout precision: the fraction of held-out records predicted as this
    section that actually belong to it, or null if there were none.
    """
    titles = _prepare_titles(books)
    is_correct = (col("section") == col("predicted_section")).cast("int")
    prediction_stats = (
        _predict(titles)
        .groupBy("predicted_section")
        .agg(
            count_if(col("section").isNull()).alias("n_suggested"),
            avg(is_correct).alias("hit_rate"),
        )
        .withColumnRenamed("predicted_section", "section")
    )
    labeled_counts = count_by_key(titles.filter(col("section").isNotNull()), "section")
    return labeled_counts.join(prediction_stats, "section", "full").fillna(
        0, ["cnt", "n_suggested"]
    )


def _prepare_titles(books: DataFrame) -> DataFrame:
    """Materialize the columns needed for training and inference, so they are parsed only once."""
    section = section_of(col("category_id")).alias("section")
    held_out = right("book_id", lit(1)).isin(*HOLDOUT_SUFFIXES).alias("held_out")
    return materialize(
        books.select("file_path", "line_no", "title", section, held_out), "titles"
    )


def _predict(titles: DataFrame) -> DataFrame:
    is_training = col("section").isNotNull() & ~col("held_out")
    train_df = titles.filter(is_training)
    inference_df = titles.filter(~is_training)
    # Ties resolve to the first label, so a title with no known tokens gets the largest section.
    section_counts = top_k(count_by_key(train_df, "section"), "section", k=MAX_SECTIONS)
    sections = [row.section for row in section_counts.collect()]
    predicted = lit(None).cast("string")
    if sections:
        inference_df = _fit(train_df, sections).transform(inference_df)
        predicted = get(lit(sections), col("prediction").cast("int"))
    return inference_df.select(
        "file_path", "line_no", "section", predicted.alias("predicted_section")
    )


def _fit(train_df: DataFrame, sections: list[str]) -> PipelineModel:
    """Train on deduplicated (title, label) pairs, so relisted books are not overweighted."""
    label = array_position(lit(sections), col("section")) - 1
    examples = train_df.select("title", label.alias("label")).distinct()
    feature_stages = [
        RegexTokenizer(
            inputCol="title", outputCol="words", pattern=TOKEN_PATTERN, gaps=False
        ),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES),
    ]
    classifier = NaiveBayes(
        modelType="complement", featuresCol="counts", probabilityCol=""
    )
    model = classifier.fit(PipelineModel(feature_stages).transform(examples))

    # Mask unseen tokens: they get each section's maximum weight and would favour small sections.
    weights = model.theta.toArray()
    seen_mask = Vectors.dense(
        (weights < weights.max(axis=1, keepdims=True)).any(axis=0)
    )
    mask_stage = ElementwiseProduct(
        scalingVec=seen_mask, inputCol="counts", outputCol="known_counts"
    )
    return PipelineModel(
        [*feature_stages, mask_stage, model.setFeaturesCol("known_counts")]
    )


def query_predict_book_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted sections for held-out records and those with an invalid category id."""
    return predict_sections(read_books(spark, data_dir))


def query_section_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per section, including records classified by title."""
    return compute_section_totals(read_books(spark, data_dir))
