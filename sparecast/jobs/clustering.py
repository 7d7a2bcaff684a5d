"""Stage 4: cluster forecastable items by demand features and label their history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from sparecast.config import Settings
from sparecast.frames import run_concurrently, join_by_item
from sparecast.guards import require_table_columns, require_unique
from sparecast.operators import labels, quality
from sparecast.operators.cluster_model import ClusterModel, fit_cluster_model
from sparecast.operators.demand_types import resolve_cluster_labels
from sparecast.operators.preprocessing import audit_scaling
from sparecast.operators.profiling import flag_dominant_features
from sparecast.operators.segments import compute_segment_profiles
from sparecast.sources.snapshots import Snapshot, SnapshotStore

STAGE = "clustering"


def run_clustering(
    features: DataFrame, history: DataFrame, store: SnapshotStore, settings: Settings
) -> Snapshot:
    """Scale and cluster `features`, then join the assignments to `history` without changing its row count.

    Both inputs are scanned several times, so they should be stored or materialized.

    Writes `clusters`, `labelled_history` and the fitted `model`, with the reports `null_counts`,
    `preprocessing`, `scale_dominance`, `cluster_sizes`, `profiles` and `unclustered_items`.
    """
    config = settings.clustering
    run_date = settings.calendar.run_date
    config.require_enough_labels()
    required = {
        "features": ["item_id", *config.features],
        "history": ["item_id", "series"],
    }
    require_table_columns({"features": features, "history": history}, required)
    features = features.select("item_id", *config.features)
    unscaled = quality.coerce_numeric(features, config.features)
    writer = store.begin(STAGE, run_date)
    (model, clustered), *_ = run_concurrently(
        store.spark,
        [
            lambda: fit_cluster_model(
                unscaled, config.features, config.count, config.seed
            ),
            lambda: require_unique(features, ["item_id"], "the features"),
            lambda: writer.write(
                null_counts=quality.column_audit({"features": features})
            ),
        ],
    )
    assignments = clustered.select("item_id", "cluster", "cluster_items", "distance")

    def write_labels() -> None:
        cluster_labels = resolve_cluster_labels(
            assignments.join(history.select("item_id", "series"), "item_id"), config
        )
        clusters = labels.with_cluster_labels(assignments, cluster_labels)
        labelled_history = join_by_item(history.drop(*clusters.columns[1:]), clusters)
        writer.write(
            clusters=clusters,
            labelled_history=labels.with_review_metadata(
                labelled_history, config.reviewed_by, run_date, config.review_comment
            ),
            cluster_sizes=labels.compute_cluster_sizes(clusters),
            unclustered_items=labelled_history.where("cluster IS NULL").select(
                "item_id"
            ),
        )

    def write_model_and_reports() -> None:
        writer.write(
            model=model.to_table(store.spark),
            preprocessing=audit_scaling(unscaled, model.scaling),
            scale_dominance=flag_dominant_features(clustered, config.features),
            profiles=compute_segment_profiles(
                join_by_item(unscaled, assignments),
                clustered,
                config.features,
                "cluster",
            ),
        )

    run_concurrently(store.spark, [write_labels, write_model_and_reports])
    return writer.commit()


def load_cluster_model(
    store: SnapshotStore, run_date: date, stage: str = STAGE
) -> ClusterModel:
    """Load the scaling parameters and centres fitted on `run_date`, to assign items to clusters without refitting."""
    return ClusterModel.from_table(store.load(stage, run_date).table("model"))
