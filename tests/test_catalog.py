import pytest

from tests.oracle import assert_same, duck
from tracklens.operators import catalog as C
from tracklens.plans import catalog as P


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.catalog_labels, P.CATALOG_LABELS_SQL),
        (P.group_by_artist, P.GROUP_BY_ARTIST_SQL),
        (P.artist_catalog_page, P.ARTIST_CATALOG_PAGE_SQL),
        (P.similar_by_page_position, P.SIMILAR_BY_PAGE_POSITION_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_matches_duckdb_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def _catalog(spark, rows):
    return spark.createDataFrame(
        rows, "track_id long, artist string, title string, album string, genre string, duration string, file string"
    )


def test_artist_groups_and_labels(spark):
    cat = _catalog(
        spark,
        [
            (3, None, "t3", "a", "g", "1000", "000/3.mp3"),
            (1, "", "t1", None, "g", "", None),
            (2, "A", "t2", "b", "g", "2:05", "000/2.mp3"),
            (4, "A ", "t4", "b", "g", "5", "000/4.mp3"),
            (2, "A", "t2", "b", "g", "2:05", "000/2.mp3"),
        ],
    )
    groups = {}
    for r in C.group_by_artist(cat).collect():
        groups.setdefault(r.artist_group, []).append((r.position, r.track_id))
    assert sorted(groups["Unknown Artist"]) == [(0, 1), (1, 3)]
    assert sorted(groups["A"]) == [(0, 2), (1, 2)]
    assert groups["A "] == [(0, 4)]
    labels = {r.track_id: (r.label, r.url) for r in C.catalog_labels(cat).collect()}
    assert labels[1] == ("t1 - null - ", "static/mp3/null")
    assert labels[3] == ("t3 - a - 1000", "static/mp3/000/3.mp3")
    page = {r.artist_group: r for r in C.artist_catalog_page(cat).collect()}
    assert page["Unknown Artist"].n_songs == 2
    assert [s.position for s in page["A"].songs] == [0, 1]


def test_positions_count_within_artist_even_when_ranges_split(spark):
    # A single hot artist spread over many range partitions still numbers densely.
    rows = [(i, "Hot", f"t{i}", "x", "g", "1", f"000/{i}.mp3") for i in range(3000)]
    rows += [(i, "Cold", f"t{i}", "x", "g", "1", f"000/{i}.mp3") for i in range(5)]
    cat = _catalog(spark, rows).repartition(16)
    got = C.group_by_artist(cat).where("artist_group = 'Hot'").orderBy("position").collect()
    assert [r.position for r in got] == list(range(3000))
    assert [r.track_id for r in got] == list(range(3000))
