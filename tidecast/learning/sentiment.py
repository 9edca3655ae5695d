"""Article polarity classifier on token ids, as an MLlib pipeline.

Token ids (0 is padding) become a bag-of-ids vector through a
CountVectorizerModel over the fixed id vocabulary. The words that say most
about the class are kept, and a perceptron with one hidden layer predicts the
probability of a positive article. Fitting, scoring and evaluation run
distributed; the fitted pipeline is saved and reloaded with MLlib's writer.

The perceptron is an MLlib model whose weights are found by ``perceptron``.
"""

from __future__ import annotations

import math

from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.learning import perceptron
from tidecast.operators.corpus import NUM_WORDS

# The network code travels with the fit, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(perceptron)

# Search space of the text classifier: the values each drawn parameter takes.
# The step length has no entry, since every step searches for its own.
SENTIMENT_SPACE = {"units": [16, 32, 64], "epochs": [10, 20, 30], "batch_size": [16, 32]}
DEFAULT_SENTIMENT_PARAMS = {"units": 16, "epochs": 20, "batch_size": 32}
# The perceptron works on dense rows, so its input is held to this many words.
TELLING_WORDS = 1000

def featurizer(num_words: int = NUM_WORDS) -> list:
    """Stages turning ``tokens`` (ids, 0 = padding) into ``features``, the counts of the most telling words."""
    words = SQLTransformer(statement=(
        "SELECT *, transform(filter(tokens, x -> x > 0), x -> CAST(x AS STRING)) AS token_words "
        "FROM __THIS__"))
    vocab = [str(i) for i in range(1, num_words)]
    counts = CountVectorizerModel.from_vocabulary(vocab, inputCol="token_words", outputCol="counts")
    telling = UnivariateFeatureSelector(featuresCol="counts", labelCol="label", outputCol="features",
                                        selectionMode="numTopFeatures")
    telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(TELLING_WORDS)
    return [words, counts, telling]


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", vector_to_array("probability")[1]) \
                 .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def log_loss(scored: DataFrame) -> float:
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("label")
    return scored.select(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]


def prepare(fit_rows: DataFrame, validation: DataFrame) -> tuple[PipelineModel, RDD]:
    """The fitted word selection, and the articles of both parts as blocks that any number of fits can read.

    The caller unpersists the blocks.
    """
    features = Pipeline(stages=featurizer()).fit(fit_rows)
    both = fit_rows.select("label", "tokens", F.lit(False).alias("held_out")).unionByName(
        validation.select("label", "tokens", F.lit(True).alias("held_out")))
    tasks = fit_rows.sparkSession.sparkContext.defaultParallelism
    # the id of a word is its place in the vocabulary, counted from 1
    to_blocks = perceptron.block_maker([i + 1 for i in sorted(features.stages[-1].selectedFeatures)], NUM_WORDS)
    return features, both.repartition(tasks).rdd.mapPartitions(to_blocks).persist(StorageLevel.MEMORY_AND_DISK)


def fit_prepared(features: PipelineModel, blocks: RDD, params: dict, seed: int = 1) -> tuple[PipelineModel, list]:
    """Fit the perceptron and keep the epoch with the lowest validation loss, the earliest of equals.

    Every epoch is one step of steepest descent over all rows, of the length that
    lowers their loss most. Without validation rows the last epoch stays. Returns
    the model and the (epoch, validation loss) history.
    """
    units, n_words = int(params["units"]), len(features.stages[-1].selectedFeatures)
    # without iterations, the estimator makes a model of the weights that it starts with
    start = MultilayerPerceptronClassifier(layers=[n_words, units, 2], maxIter=0, seed=seed,
                                           blockSize=int(params["batch_size"]))
    row = SparkSession.active().createDataFrame([(0.0, Vectors.sparse(n_words, []))], ["label", "features"])
    weights = start.fit(row).weights.toArray()
    slope, _ = perceptron.gradient(blocks, weights, units)
    best, lowest, history = weights, math.inf, []
    for epoch in range(1, int(params["epochs"]) + 1):
        weights = perceptron.step(blocks, weights, slope, units)
        slope, loss = perceptron.gradient(blocks, weights, units)
        history.append((epoch, loss))
        if loss is None or loss < lowest:
            best, lowest = weights, math.inf if loss is None else loss
    return PipelineModel(stages=[*features.stages, start.setInitialWeights(Vectors.dense(best)).fit(row)]), history


def fit_classifier(fit_rows: DataFrame, validation: DataFrame, params: dict, seed: int = 1) -> tuple[PipelineModel, list]:
    """Fit the whole pipeline with one parameter set; returns the model and its (epoch, validation loss) history."""
    features, blocks = prepare(fit_rows, validation)
    fitted = fit_prepared(features, blocks, params, seed)
    blocks.unpersist()
    return fitted


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of class 1 and the hard class (probability above 0.5)."""
    return positive_probability(model.transform(rows))
