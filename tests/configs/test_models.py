"""Tests for the models built on pipeline configs: health risk, size classes and outlier detection."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, exp, log

from headwater.configs import inventory, outliers, risk, sizing
from headwater.plans.configs import TRAINING_CUTOFF
from headwater.sources.tables import Tables
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.rows import fetch, frame


def make_resource_config(cores, memory) -> dict:
    return {
        "processorsList": [
            {"podContext": {"requestCores": cores, "requestMemory": memory}}
        ]
    }


def make_config_fetches(configs: list[dict]):
    return frame(
        "config_fetches",
        [fetch(n, f"p{n}", config) for n, config in enumerate(configs)],
    )


def test_risk_model_ranks_held_out_unhealthy_pipelines_above_healthy(
    spark, larger_sample_dir
):
    fetches = Tables(spark, larger_sample_dir)["config_fetches"]
    labels = inventory.flat_inventory(fetches).withColumn(
        "bad", col("health") != "HEALTHY"
    )
    rows = (
        risk.predict_health_risk(fetches, TRAINING_CUTOFF)
        .join(labels, "pipeline_name")
        .collect()
    )
    unhealthy_scores, healthy_scores = (
        np.array([row.risk for row in rows if row.bad == label])
        for label in (True, False)
    )
    assert min(len(unhealthy_scores), len(healthy_scores)) > 100
    assert (np.sign(unhealthy_scores[:, None] - healthy_scores).mean() + 1) / 2 >= 0.75


def test_risk_model_ignores_health_labels_of_scored_pipelines(spark):
    def make_config(created_at: str, health: str | None, memory: str | None) -> dict:
        return {"createdDatetime": created_at, "health": health} | make_resource_config(
            2, memory
        )

    training_configs = [
        make_config("2023-01-01", "UNHEALTHY", "64M"),
        make_config("2023-01-01", "HEALTHY", "8G"),
    ]
    health_variants = [
        make_config("2024-07-01", health, "64M")
        for health in ("HEALTHY", "DEGRADED", None)
    ]
    memory_variants = [
        make_config("2025-01-01", None, "8G"),
        make_config("2025-01-01", None, None),
    ]
    configs = [
        *health_variants,
        *memory_variants,
        make_config("unreadable", "HEALTHY", "8G"),
        *training_configs * 5,
    ]
    scores = dict(
        collect_sorted_rows(
            risk.predict_health_risk(make_config_fetches(configs), TRAINING_CUTOFF)
        )
    )
    assert set(scores) == {"p0", "p1", "p2", "p3", "p4"}
    assert 1 > scores["p0"] == scores["p1"] == scores["p2"] > 0.5 > scores["p3"] > 0

    single_class_scores = risk.predict_health_risk(
        make_config_fetches([health_variants[0], training_configs[0]]), TRAINING_CUTOFF
    )
    assert_rows_equal(single_class_scores, [("p0", 0.5)])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_size_class_centroids_are_geometric_means_of_members(spark, request, folder):
    fetches = Tables(spark, request.getfixturevalue(folder))["config_fetches"]
    resource_requests = inventory.explode_processors(fetches).filter(
        "cores > 0 AND memory_mb > 0"
    )
    join_keys = ["pipeline_name", "element_index"]
    assignments = resource_requests.join(
        sizing.assign_size_classes(fetches), join_keys, "full"
    )
    centroids = assignments.groupBy("size_class", "class_cores", "class_memory_mb").agg(
        exp(avg(log("cores"))), exp(avg(log("memory_mb")))
    )
    rows = sorted(collect_sorted_rows(centroids), key=lambda row: row[1:3])
    assert [row[0] for row in rows] == [0, 1, 2, 3]
    assert all(row[1:3] == pytest.approx(row[3:]) for row in rows)


def test_outliers_are_detected_per_project(spark):
    baseline = {"projectAssetID": "1", "soxPipeline": True} | make_resource_config(
        2, "4G"
    )
    outlier_configs = [
        baseline | {"soxPipeline": False},
        baseline | make_resource_config(2, "512G"),
    ]
    peer_configs = [
        baseline | {"owner": f"team {n}"} | make_resource_config(1 + n % 3, "4G")
        for n in range(14)
    ]
    other_project = [
        {"projectAssetID": "2", "soxPipeline": False} | make_resource_config(2, "512G")
    ] * 8
    too_few_peers = [
        config | {"projectAssetID": "3"}
        for config in [baseline, baseline, *outlier_configs]
    ]
    result = outliers.find_outliers(
        make_config_fetches(
            [*outlier_configs, *peer_configs, *other_project, *too_few_peers, {}]
        )
    )
    assert_rows_equal(
        result.select("pipeline_name", "setting", "value", "usual_value", "peers"),
        [
            ("p0", "sox", "false", "true", 15),
            ("p1", "memory_mb", "524288.0", "4096.0", 15),
        ],
    )


def test_risk_model_learns_rare_category_of_high_cardinality_feature(spark):
    def make_config(created_at: str, tier: str, health: str | None = None) -> dict:
        return {
            "createdDatetime": created_at,
            "health": health,
            "assetConfiguration": {"tier": tier},
        }

    common_configs = [
        make_config("2023-01-01", f"t{n % 300}", "HEALTHY") for n in range(1500)
    ]
    rare_configs = [make_config("2023-01-01", "rare", "UNHEALTHY")] * 4
    scoring_configs = [
        make_config("2025-01-01", tier) for tier in ("rare", "unheard of")
    ]
    scores = dict(
        collect_sorted_rows(
            risk.predict_health_risk(
                make_config_fetches(scoring_configs + common_configs + rare_configs),
                TRAINING_CUTOFF,
            )
        )
    )
    assert scores["p0"] > 0.5 > 0.05 > scores["p1"]
