"""Text classification of comments by rating colour."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebeacon.commands import command
from sitebeacon.defaults import TRAINING_CUTOFF
from sitebeacon.functions.dates import midnight
from sitebeacon.health.ratings import comment_colour_as_of
from sitebeacon.sources.reader import Source, read_source
from sitebeacon.sources.workspace import materialize_measured

_COMMENT_KEYS = ["key2", "key1", "last_updated_on"]

# Match a word in any script, or a single symbol such as a flag or a tick. Numbers carry no sentiment.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{S}"


@command
def comment_colour_model(
    spark: SparkSession, source: Source, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the colour of each comment written on or after `cutoff`, alongside the colour in effect at the time.

    A naive Bayes classifier is trained on all earlier comments. A green rating whose comment is classified
    as red is worth reviewing. Without training data, every comment is predicted green.
    """
    texts = (
        read_source(spark, source, "long_text")
        .filter("line_text IS NOT NULL")
        .groupBy(*_COMMENT_KEYS)
        .agg(F.max("line_text").alias("text"))
    )
    labelled = (
        comment_colour_as_of(spark, source)
        .filter("colour IS NOT NULL")
        .drop("rated_at")
        .join(texts, _COMMENT_KEYS)
    )
    comments, metrics = materialize_measured(
        labelled.withColumn("is_past", F.col("last_updated_on") < midnight(cutoff)),
        colours="sort_array(collect_set(IF(is_past, colour, NULL)))",
    )
    scoring_df = comments.filter("NOT is_past")
    if not metrics["colours"]:
        return scoring_df.selectExpr(
            *_COMMENT_KEYS, "colour", "'GREEN' AS predicted_colour"
        )

    colours = F.lit(list(metrics["colours"]))
    training_df = comments.filter("is_past").withColumn(
        "label", F.array_position(colours, F.col("colour")) - 1
    )
    model = NaiveBayes().fit(_with_features(training_df))
    return model.transform(_with_features(scoring_df)).select(
        *_COMMENT_KEYS,
        "colour",
        F.get(colours, F.col("prediction").cast("int")).alias("predicted_colour")
    )


def _with_features(comments: DataFrame) -> DataFrame:
    """Add a fixed-size term frequency vector for the full text. Feature hashing avoids fitting a vocabulary."""
    tokens = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=_TOKEN_PATTERN, gaps=False
    ).transform(comments)
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**16
    ).transform(tokens)
