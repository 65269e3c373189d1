"""Triage model output: explain flagged lines, cluster lines and find possible false negatives."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.functions.network import MultilayerPerceptron
from linesift.functions.vectors import (
    UNKNOWN,
    WordMatrix,
    owners,
    split_by_lengths,
    to_matrix,
)
from linesift.model import ABNORMAL, LABELS, NORMAL, LineModel
from linesift.operators.embedding import Embedder
from linesift.operators.examples import Examples
from linesift.operators.lines import drop_duplicate_deliveries, tokenize
from linesift.operators.scoring import Scorer
from linesift.operators.skew import repartition_small_scan, top_k_per_group
from linesift.operators.training import summarize_features
from linesift.session import checkpoint

_TRIALS_PER_BATCH = 20_000
_MIN_VARIANCE = 1e-12


def _score_leave_one_out(
    network: MultilayerPerceptron,
    flag_class: int,
    words: WordMatrix,
    messages: pa.ListArray,
) -> pa.ListArray:
    """Score each message once per distinct in-vocabulary token, with that token left out.

    A token is removed by subtracting its contribution from the first layer's input, so the cost is
    linear rather than quadratic in the message length.
    """
    vocab_indices, lengths = words.locate(messages)
    known_positions = np.flatnonzero(vocab_indices != UNKNOWN)
    unique_word_ids, token_to_word = np.unique(
        vocab_indices[known_positions], return_inverse=True
    )
    token_to_line = owners(lengths)[known_positions]
    _, first_indices, term_counts = np.unique(
        token_to_line * len(unique_word_ids) + token_to_word,
        return_index=True,
        return_counts=True,
    )
    line_indices = token_to_line[first_indices]
    word_indices = token_to_word[first_indices]
    weights = (term_counts / lengths[line_indices])[:, None]

    line_inputs = network.project(words.means(vocab_indices, lengths))
    word_inputs = network.project(words.rows[unique_word_ids])
    scores = np.zeros(len(line_indices))
    for start in range(0, len(line_indices), _TRIALS_PER_BATCH):
        batch = slice(start, start + _TRIALS_PER_BATCH)
        ablated_inputs = (
            line_inputs[line_indices[batch]]
            - weights[batch] * word_inputs[word_indices[batch]]
        )
        scores[batch] = network.probabilities(ablated_inputs)[:, flag_class]

    fields = [
        scores.round(9),
        messages.flatten().take(known_positions[first_indices]),
        scores,
    ]
    trials = pa.StructArray.from_arrays(fields, ["rounded", "token", "score_without"])
    return split_by_lengths(trials, np.bincount(line_indices, minlength=len(lengths)))


def explain_flagged(lines: DataFrame, model: LineModel) -> DataFrame:
    """For each flagged line, return the in-vocabulary ``token`` whose removal lowers its score most.

    Scores are compared at nine decimal places, and ties go to the first token in code point order.
    """
    leave_one_out = partial(
        _score_leave_one_out, model.network, model.labels.index(ABNORMAL)
    )
    trials_type = "array<struct<rounded: double, token: string, score_without: double>>"
    flagged = tokenize(Scorer(model).flagged(lines))
    with_trials = Embedder.of(model).map_messages(
        flagged, "trials", leave_one_out, trials_type
    )
    with_min_trial = with_trials.filter(F.size("trials") > 0).withColumn(
        "lowest", F.array_min("trials")
    )
    explanations = with_min_trial.select(
        "line_id", "score", "lowest.token", "lowest.score_without"
    )
    return drop_duplicate_deliveries(explanations)


def find_outlier_lines(
    lines: DataFrame, labeled: DataFrame, model: LineModel, max_per_job: int = 10
) -> DataFrame:
    """Return each job's unflagged lines that are farthest from the normal ``labeled`` lines.

    The ``distance`` is the sum of squared z-scores over the dimensions in which normal lines vary.
    """
    embedder = Embedder.of(model)
    normal_stats = summarize_features(
        Examples(labeled.filter(F.col("label") == NORMAL), embedder, LABELS)
    )
    if normal_stats is None:
        lines, centroid, weights = lines.limit(0), 0, np.zeros(model.vector_size)
    else:
        centroid = normal_stats.mean
        weights = 1 / np.where(
            normal_stats.variance > _MIN_VARIANCE, normal_stats.variance, np.inf
        )

    def compute_distance(vectors: np.ndarray) -> pa.Array:
        return pa.array(np.einsum("ij,j->i", np.square(vectors - centroid), weights))

    unflagged = tokenize(Scorer(model).score(lines).filter(~F.col("flagged")))
    with_distance = embedder.map_vectors(
        unflagged, "distance", compute_distance, "double"
    )
    candidates = drop_duplicate_deliveries(
        with_distance.select("job_id", "line_id", "distance")
    )
    order = [F.round("distance", 6).desc(), F.asc("line_id")]
    outliers = top_k_per_group(candidates, ["job_id"], order, max_per_job)
    return outliers.select("job_id", "place", "line_id", "distance")


def cluster_lines(
    lines: DataFrame,
    embedder: Embedder,
    num_clusters: int = 20,
    tolerance: float = 1e-3,
    max_iter: int = 300,
    seed: int = 1234,
) -> DataFrame:
    """Cluster raw lines by running k-means on their message embeddings.

    Returns each line's ``cluster_id`` and its Euclidean ``distance`` from the cluster centroid.
    K-means runs until no centroid moves by more than ``tolerance``, or for ``max_iter`` iterations.
    """
    if num_clusters < 2:
        raise ValueError("At least two clusters are needed")
    distinct_lines = checkpoint(
        drop_duplicate_deliveries(lines.select("line_id", "value"))
    )
    text_embeddings = embedder.embed(tokenize(distinct_lines.groupBy("value").count()))
    point = array_to_vector(F.col("features")).alias("point")
    weighted_features = text_embeddings.groupBy("features").agg(
        F.sum("count").alias("count")
    )
    points = checkpoint(weighted_features.select(point, "count"))

    # K-means needs k distinct initial centroids, which deduplicating the points guarantees.
    k = min(num_clusters, points.count())
    if k < 2:
        return distinct_lines.select(
            "line_id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    column_params = {
        "featuresCol": "point",
        "weightCol": "count",
        "predictionCol": "cluster_id",
    }
    kmeans = KMeans(
        k=k,
        initMode="random",
        maxIter=max_iter,
        tol=tolerance,
        seed=seed,
        **column_params,
    )
    model = kmeans.fit(points)

    # The fitted centroids lag one iteration behind the final assignment, so recompute them.
    weighted_mean = Summarizer.mean(F.col("point"), F.col("count"))
    centroids = np.zeros((k, embedder.vector_size))
    for cluster_id, vector in (
        model.transform(points).groupBy("cluster_id").agg(weighted_mean).collect()
    ):
        centroids[cluster_id] = vector.toArray()

    @F.arrow_udf("double")
    def compute_centroid_distance(vectors: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        offsets = (
            to_matrix(vectors, centroids.shape[1]) - centroids[cluster_ids.to_numpy()]
        )
        return pa.array(np.linalg.norm(offsets, axis=1))

    distance = compute_centroid_distance("features", "cluster_id").alias("distance")
    embedded = embedder.embed(tokenize(repartition_small_scan(distinct_lines))).select(
        "*", point
    )
    return model.transform(embedded).select("line_id", "cluster_id", distance)
