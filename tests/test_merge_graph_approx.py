"""Merges, graph algorithms and approximate summaries against brute-force versions."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from soundstage.plans import graph
from soundstage.plans.catalog import build_catalog
from soundstage.sources.records import read_artist_rows, read_track_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    folder = data_dir("sf0.001")
    return read_track_rows(spark, folder), read_artist_rows(spark, folder)


# --- merges ---------------------------------------------------------------------


# --- graph ----------------------------------------------------------------------

# Made-up credits: two clusters joined through shared tracks, a loner and an empty id.
CREDITS = [
    ("t1", "a"), ("t1", "b"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t3", "a"), ("t3", "b"),
    ("t4", "d"), ("t4", "e"), ("t5", "f"), ("t6", "e"), ("t6", "g"), ("t6", ""), ("t7", "c"),
]


def _credits(spark):
    return spark.createDataFrame(CREDITS, "TrackId string, ArtistId string")


def _brute_pairs():
    per_track = defaultdict(set)
    for t, a in CREDITS:
        if a:
            per_track[t].add(a)
    pairs = defaultdict(set)
    for t, artists in per_track.items():
        for x, y in itertools.combinations(sorted(artists), 2):
            pairs[(x, y)].add(t)
    return {k: len(v) for k, v in pairs.items()}


def test_collaboration_pairs(spark):
    got = {(r.artist_a, r.artist_b): r.tracks for r in graph.collaboration_pairs(_credits(spark)).collect()}
    assert got == _brute_pairs()


def test_components_match_breadth_first_search(spark):
    adj = defaultdict(set)
    vertices = {a for _, a in CREDITS if a}
    for (x, y) in _brute_pairs():
        adj[x].add(y)
        adj[y].add(x)
    expected = {}
    for v in vertices:
        seen, todo = {v}, [v]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        expected[v] = (min(seen), len(seen))
    got = {r.ArtistId: (r.component, r.size) for r in graph.connected_components(_credits(spark)).collect()}
    assert got == expected


def test_rank_matches_linear_solve(spark):
    pairs = _brute_pairs()
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (x, y), c in pairs.items():
        w[idx[x], idx[y]] = w[idx[y], idx[x]] = c
    m = (w / w.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.ArtistId: r.score for r in graph.collaboration_rank(_credits(spark)).collect()}
    for v in nodes:
        assert got[v] == pytest.approx(exact[idx[v]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0)


def test_rank_that_does_not_converge_is_an_error(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        graph.collaboration_rank(_credits(spark), tol=1e-12, max_rounds=5)


# --- approximate summaries ---------------------------------------------------------------


def test_collaboration_rank_settles_in_few_rounds(spark):
    """A line of artists, on which plain iteration takes about a hundred rounds."""
    rows = [(f"t{i}", a) for i in range(12) for a in (f"a{i:02d}", f"a{i + 1:02d}")]
    found = graph.collaboration_rank(spark.createDataFrame(rows, "TrackId string, ArtistId string"), max_rounds=40).collect()
    assert len(found) == 13 and abs(sum(r.score for r in found) - 1) < 1e-9


def test_credits_are_read_without_checking_artists(raw):
    written = []

    def cut(df, name):
        written.append(name)
        return df

    cat = build_catalog(*raw, cut=cut)
    assert cat.track_credits.columns == ["TrackId", "ArtistId"] and written == ["checked-tracks"]
    assert cat.artists.columns[0] == cat.artist_genres.columns[1] == "ArtistId"
    assert written == ["checked-tracks", "checked-artists"]
