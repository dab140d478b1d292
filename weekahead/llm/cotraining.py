"""A quality classifier using co-training (Blum and Mitchell, 1998), for corpora with few labelled documents.

One linear classifier uses content features and the other uses page metadata. In each round, each classifier is
refitted on the labelled documents plus the other's high-confidence pseudo-labels. A labelled holdout set is used to
calibrate both classifiers and to fit the final ensemble weights.

The classifiers are ridge regressions, so each round is a single pass that sums two small matrices over all documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from weekahead.llm.batches import Columns, map_slices
from weekahead.llm.calibration import Calibration
from weekahead.llm.quality_views import VIEW_DIMENSIONS, describe, to_feature_matrix
from weekahead.llm.staging import stage
from weekahead.sources.shared import scratch_folder

_TEACHER_VIEWS = {"content": "page", "page": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. A view assigns a pseudo-label when its calibrated probability reaches ``confidence``.

    The total weight of pseudo-labels is capped at ``pseudo_weight`` times that of the true labels. One in
    ``calibrate_every`` labelled documents is held out for calibration, and at most ``most_calibration_rows`` are used.
    """

    exchanges: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.5
    penalty: float = 0.1
    calibrate_every: int = 4
    most_calibration_rows: int = 10_000


@dataclass(frozen=True)
class ViewClassifier:
    """A linear classifier for one view. ``weights`` give a margin that ``calibration`` maps to a probability of good quality."""

    view: str
    weights: np.ndarray
    calibration: Calibration
    pseudo_labels: int

    def margins(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return _compute_margins(batch, self.view, self.weights)

    def probabilities(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return self.calibration([self.margins(batch)])


@dataclass(frozen=True)
class QualityModel:
    views: dict[str, ViewClassifier]
    blend: Calibration

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig = CoTrainingConfig(),
    ) -> "QualityModel":
        """Co-train on the materialised output of :func:`describe` and ``labels`` (``doc_id``, ``quality``).

        Null labels are ignored, and conflicting labels for an id resolve to 0. With no calibration labels, all scores are 0.5.
        """
        labels_by_doc = (
            labels.select("doc_id", col("quality").cast("int"))
            .dropna()
            .groupBy("doc_id")
        )
        examples = features.filter("has_words").join(
            labels_by_doc.agg(F.min("quality").alias("label")), "doc_id", "left"
        )
        doc_hash = xxhash64(col("doc_id").cast("long"))
        is_holdout = col("label").isNotNull() & (
            pmod(doc_hash, config.calibrate_every) == 0
        )
        with scratch_folder(features.sparkSession) as staging_dir:
            examples = stage(examples, staging_dir)
            holdout = (
                examples.filter(is_holdout)
                .orderBy(doc_hash)
                .limit(config.most_calibration_rows)
                .toArrow()
            )
            views = {}
            for _ in range(1 + config.exchanges):
                moments = _compute_moments(
                    examples.filter(~is_holdout), views, config.confidence
                )
                views = {
                    view: _refit(view, moments[view], holdout, config)
                    for view in _TEACHER_VIEWS
                }
        margins = [view.margins(holdout) for view in views.values()]
        return cls(
            views, Calibration((0, 0, 0)).refit(margins, holdout["label"].to_numpy())
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``content_score`` and ``page_score`` for every row. Text with no words scores 0."""
        views, blend = self.views, self.blend

        def predict(batch: pa.RecordBatch) -> Columns:
            scores = {
                f"{name}_score": view.probabilities(batch)
                for name, view in views.items()
            }
            scores["score"] = blend([view.margins(batch) for view in views.values()])
            return {
                name: score * batch["has_words"].to_numpy(zero_copy_only=False)
                for name, score in scores.items()
            }

        schema = "score double, content_score double, page_score double"
        return map_slices(features, predict, schema, keep=["doc_id"], by="content")


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Fit a model on the documents and predict the probability of good quality for every row, regardless of its id.

    Duplicate rows are each counted, and empty input produces no rows. Each text is read once, in full, regardless of
    its length.
    """
    features = stage(describe(docs))
    return QualityModel.fit(features, labels, config).score(features)


def _compute_moments(
    examples: DataFrame, teachers: dict[str, ViewClassifier], confidence: float
) -> dict[str, np.ndarray]:
    """Compute each view's Gram matrices of its features and the +1/-1 label, separately for true labels and pseudo-labels."""
    shapes = {
        view: (2, num_features + 1, num_features + 1)
        for view, num_features in VIEW_DIMENSIONS.items()
    }

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = {view: np.zeros(shape, np.int64) for view, shape in shapes.items()}
        for batch in batches:
            true_labels = (
                2 * batch["label"].cast(pa.float64()).fill_null(0.5).to_numpy() - 1
            )
            for view, teacher in _TEACHER_VIEWS.items():
                probs = (
                    teachers[teacher].probabilities(batch)
                    if teachers
                    else np.full(len(batch), 0.5)
                )
                pseudo_labels = np.where(
                    (true_labels == 0) & (np.abs(probs - 0.5) >= confidence - 0.5),
                    np.sign(probs - 0.5),
                    0,
                )
                features = to_feature_matrix(batch, view)
                for label_type, targets in enumerate((true_labels, pseudo_labels)):
                    labelled_rows = np.column_stack([features, targets])[targets != 0]
                    moments[view][label_type] += (
                        labelled_rows.T @ labelled_rows
                    ).astype(np.int64)
        flat = np.concatenate(
            [np.triu(view_moments).ravel() for view_moments in moments.values()]
        )
        yield pa.record_batch({"cell": np.flatnonzero(flat), "value": flat[flat != 0]})

    partial_sums = examples.select("label", *VIEW_DIMENSIONS).mapInArrow(
        accumulate, "cell long, value long"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    end_offsets = np.cumsum([np.prod(shape) for shape in shapes.values()])
    flat = np.zeros(end_offsets[-1])
    flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    upper_triangles = {
        view: part.reshape(shapes[view])
        for view, part in zip(shapes, np.split(flat, end_offsets))
    }
    return {view: part + np.triu(part, 1).mT for view, part in upper_triangles.items()}


def _refit(
    view: str, moments: np.ndarray, holdout: pa.Table, config: CoTrainingConfig
) -> ViewClassifier:
    true_moments, pseudo_moments = moments
    true_count = true_moments[-1, -1]
    pseudo_count = pseudo_moments[-1, -1]
    gram = true_moments + pseudo_moments * min(
        config.pseudo_weight * true_count / max(pseudo_count, 1), 1
    )
    weights = np.linalg.solve(
        gram[:-1, :-1] + config.penalty * 255**2 * np.eye(VIEW_DIMENSIONS[view]),
        gram[:-1, -1],
    )
    calibration = Calibration((0, 0)).refit(
        [_compute_margins(holdout, view, weights)], holdout["label"].to_numpy()
    )
    return ViewClassifier(view, weights, calibration, int(pseudo_count))


def _compute_margins(
    batch: pa.RecordBatch | pa.Table, view: str, weights: np.ndarray
) -> np.ndarray:
    return (to_feature_matrix(batch, view) * weights).sum(axis=1)
