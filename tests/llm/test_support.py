"""Tests for shared helpers: all-pairs cells, components, scratch tables and boosted trees."""

from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm.support import training
from kerbflow.llm.support.cells import assign_all_pairs_cells
from kerbflow.llm.support.documents import select_valid_texts
from kerbflow.llm.support.links import find_connected_components
from kerbflow.llm.support.scratch import ScratchDirectory
from tests.llm.support import create_df, compute_degrees_and_components
from tests.support.comparing import collect_sorted_rows


def test_hot_key_is_split_into_bounded_cells_without_replicating_other_keys(spark):
    members_df = spark.range(3000).withColumn("key", F.greatest("id", F.lit(999)))
    with ScratchDirectory(spark, "test") as scratch:
        assigned_df = assign_all_pairs_cells(
            members_df, ["key"], ["id"], F.lit(1 / 128), scratch
        )
        cell_sizes = collect_sorted_rows(
            assigned_df.groupBy("key", "left_block", "right_block").count()
        )
    hot_cell_sizes = [size for key, _, _, size in cell_sizes if key == 999]
    assert len(hot_cell_sizes) == 36 and max(hot_cell_sizes) < 300
    assert sum(size for *_, size in cell_sizes) - sum(hot_cell_sizes) == 2000


def test_hot_doc_id_is_pre_aggregated_to_its_first_text(spark):
    hot_rows = [(1, f"version {i}") for i in range(500)] + [(2, "é"), (2, None)] * 250
    texts_df = select_valid_texts(
        create_df(spark, [*hot_rows, (3, "b"), (3, "a"), (None, "c")])
    )
    assert texts_df.columns == ["doc_id", "text"]
    assert collect_sorted_rows(texts_df) == [
        (1, "version 0"),
        (2, ""),
        (3, "a"),
        (3, "b"),
    ]


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_component_id_is_min_vertex_id_regardless_of_task_size(spark, edges_per_task):
    ids = Random(1).sample(range(1000), 60)
    edges = [pair for i, pair in enumerate(zip(ids, ids[1:])) if i % 20 != 10]
    edges_df = create_df(spark, edges, "a long, b long")
    with ScratchDirectory(spark, "test") as scratch:
        actual = collect_sorted_rows(
            find_connected_components(edges_df, scratch, edges_per_task)
        )
    assert actual == sorted(
        (vertex, stats[1])
        for vertex, stats in compute_degrees_and_components(ids, edges).items()
    )


def test_star_and_long_chain_are_contracted_across_blocks(spark):
    star = [(5000, leaf) for leaf in range(3000, 4500)]
    chain = [(vertex, vertex + 1) for vertex in range(-1000, 2000)]
    edges_df = create_df(
        spark, [*star, *chain, *star[:9], (7000, 7001)], "a long, b long"
    )
    with ScratchDirectory(spark, "test") as scratch:
        sizes = collect_sorted_rows(
            find_connected_components(edges_df, scratch, 500)
            .groupBy("component")
            .count()
        )
    assert sizes == [(-1000, 3001), (3000, 1501), (7000, 2)]


def test_scratch_uses_checkpoint_dir_and_keeps_only_result_on_exit(spark):
    with ScratchDirectory(spark, "test") as scratch:
        step_df = scratch.step(spark.range(3))
        result_df = scratch.result(step_df)
        step_file = Path(urlsplit(step_df.inputFiles()[0]).path)
        assert step_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not step_file.exists()
    assert result_df.count() == 3


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        training.sample_training_rows(spark.range(0, 9000, 1, n), "id", 50)
        for n in (1, 7)
    ]
    assert collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])
    assert samples[0].count() == 50


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(2)
    features = rng.uniform(size=(4000, 3))
    true_probs = np.where((features[:, 0] > 0.4) & (features[:, 1] < 0.7), 0.9, 0.1)
    labels = rng.uniform(size=4000) < true_probs
    trees = training.fit_boosted_trees(features, labels)
    calibration = training.fit_calibration(
        training.compute_out_of_fold_margins(features, labels), labels
    )
    assert (
        np.abs(calibration.probabilities(trees.margins(features)) - true_probs).mean()
        < 0.05
    )

    features_df = create_df(
        spark, enumerate(features[:50].tolist()), "id long, row array<double>"
    )
    scored_rows = collect_sorted_rows(
        features_df.select("id", trees.margin_column(F.col("row")).alias("margin"))
    )
    np.testing.assert_allclose(
        [margin for _, margin in scored_rows], trees.margins(features[:50])
    )


def test_calibration_pools_adjacent_violators():
    margins = np.array([1.0, 2, 3, 4, 4, 5])
    calibration = training.fit_calibration(margins, np.array([0, 1, 0, 1, 0, 1]))
    assert calibration.probabilities(margins).tolist() == [0, 0.5, 0.5, 0.5, 0.5, 1]
    assert [calibration.margin_at(probability) for probability in (0.25, 0.75)] == [
        1.5,
        4.5,
    ]
