import numpy as np
import pytest

from litsieve.matrices import normalise_rows
from litsieve.operators import maps
from litsieve.plans import search_sql, topics, topics_sql
from litsieve.primitives.cloud import Cloud
from tests.support import connect_duckdb, frame, collect_rows, load_unit_vectors


def load_all_vectors(folder):
    entry_ids, entry_vectors = load_unit_vectors(folder, "bibliography", "bib_vectors")
    paper_ids, paper_vectors = load_unit_vectors(folder)
    keys = [("bibliography", key) for key in entry_ids] + [
        ("papers", key) for key in paper_ids
    ]
    return keys, np.vstack([entry_vectors, paper_vectors])


def test_projection_matches_first_two_principal_components(spark, folder):
    keys, unit_vectors = load_all_vectors(folder)
    centred = unit_vectors - unit_vectors.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred).Vh[:2]
    ]
    rows = sorted(collect_rows(topics.project_2d(spark, folder)))
    assert [row[:2] for row in rows] == keys
    assert np.array([row[2:] for row in rows]) == pytest.approx(
        centred @ np.array(axes).T, abs=1e-9
    )


def test_map_labels_topics_and_flags_search_hits(spark, odd):
    with connect_duckdb(odd) as connection:
        labels = connection.sql(
            f"SELECT uuid, min(topic) FROM ({topics_sql.LABEL_TOPICS}) GROUP BY 1"
        )
        topic_by_key = {
            ("bibliography", key): topic for key, topic in labels.fetchall()
        }
        hits = connection.sql(
            f"SELECT 'papers', uuid FROM ({search_sql.SELECT_TOP_HITS})"
        ).fetchall()
    rows = sorted(collect_rows(topics.literature_map(spark, odd)))
    keys, unit_vectors = load_all_vectors(odd)
    assert [row[:4] for row in rows] == [
        (*key, topic_by_key.get(key), key in hits) for key in keys
    ]
    assert len({row[4:] for row in rows}) >= 0.9 * len(
        np.unique(unit_vectors.round(6), axis=0)
    )


def test_map_neighbours_are_similar_papers(spark, given):
    coordinates = np.array(
        [row[4:] for row in sorted(collect_rows(topics.literature_map(spark, given)))]
    )
    assert_preserves_neighbours(coordinates, load_all_vectors(given)[1])


def test_dense_areas_use_local_landmarks(spark, monkeypatch):
    for name, value in {
        "TOP_LANDMARKS": 2,
        "AREA_POINTS": 100,
        "SUB_LANDMARKS": 16,
    }.items():
        monkeypatch.setattr(maps, name, value)
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(30, 16)).repeat(30, axis=0) + rng.normal(size=(900, 16)) / 5
    )
    matrix[::3] = matrix[0]
    rows = [(f"{n:03}", vector.tolist()) for n, vector in enumerate(matrix)]
    cloud = Cloud(frame(spark, "uuid string, embeddings array<float>", *rows), 16)
    coordinates = np.array(
        [
            row[1:]
            for row in sorted(collect_rows(maps.compute_neighbourhood_layout(cloud)))
        ]
    )
    assert len(np.unique(coordinates[::3], axis=0)) == 1
    unique_mask = np.arange(900) % 3 > 0
    assert_preserves_neighbours(
        coordinates[unique_mask], normalise_rows(matrix[unique_mask])
    )


def assert_preserves_neighbours(coordinates, unit_vectors):
    distances = np.linalg.norm(coordinates[:, None] - coordinates, axis=2)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(distances, np.inf)
    neighbour_similarities = similarities[
        np.arange(len(unit_vectors)), distances.argmin(axis=1)
    ]
    assert (
        np.mean(
            (similarities > neighbour_similarities[:, None]).sum(axis=1)
            <= len(unit_vectors) // 10
        )
        >= 0.8
    )
    assert len(np.unique(coordinates.round(6), axis=0)) >= 0.9 * len(
        np.unique(unit_vectors, axis=0)
    )


@pytest.mark.parametrize("count", [1, 2, 7])
def test_small_inputs_get_distinct_finite_coordinates(spark, count):
    rows = [(str(n), np.eye(8)[n].tolist()) for n in range(count)]
    cloud = Cloud(frame(spark, "uuid string, embeddings array<float>", *rows), 8)
    coordinates = collect_rows(maps.compute_neighbourhood_layout(cloud), "x", "y")
    assert len(set(coordinates)) == count and np.isfinite(coordinates).all()
