from tests.oracle import assert_same, duck
from tracklens.plans import albums


def test_matches_duckdb_sql(spark, sf001):
    page = albums.suggested_albums_page(spark, sf001)
    assert page.count() > 0
    assert_same(page, duck(sf001), albums.SUGGESTED_ALBUMS_PAGE_SQL)


def _vector(*head):
    return [*map(float, head), *[0.0] * (albums.DIMENSIONS - len(head))]


def test_albums_by_taste_without_played_ones(spark):
    rows = [
        (1, "t1", "A", "near", "1:00", "1.mp3"),
        (1, "t0", "A", "near", "1:00", "9.mp3"),  # the same track again, with another title and file
        (2, "t2", "A", "near", "1:00", "2.mp3"),  # no vector, yet part of the album
        (3, "t3", None, "far", "1:00", "3.mp3"),
        (4, "t4", "B", "near", "1:00", "4.mp3"),  # as near as A's album
        (5, "t5", "B", "heard", "1:00", "5.mp3"),
        (6, "t6", "B", "heard", "1:00", "6.mp3"),
        (7, "t7", "B", "", "1:00", "7.mp3"),
        (8, "t8", "B", None, "1:00", "8.mp3"),
        (9, "t9", "C", "silent", "1:00", "9.mp3"),
    ]
    catalog = spark.createDataFrame(rows, "track_id long, title string, artist string, album string, duration string, file string")
    heads = {1: (2, 0), 3: (0, 1), 4: (5, 0), 5: (1, 0), 7: (1, 0), 8: (1, 0), 9: (0, 0)}
    vectors = spark.createDataFrame([(t, _vector(*h)) for t, h in heads.items()], "track_id long, vector array<double>")
    profiles = spark.createDataFrame([(10, _vector(1, 0))], "user_id long, profile array<double>")
    counts = spark.createDataFrame([(10, 6, 3)], "user_id long, track_id long, plays long")
    for feed in (catalog, catalog.unionByName(catalog)):
        got = sorted(albums.suggest_albums(feed, vectors, profiles, counts).collect(), key=lambda r: r["rank"])
        assert [(r["rank"], r.artist_group, r.album) for r in got] == [(1, "A", "near"), (2, "B", "near"), (3, "Unknown Artist", "far")]
        assert [tuple(s) for s in got[0].songs] == [
            (1, "t0 - near - 1:00", "static/mp3/1.mp3"),
            (2, "t2 - near - 1:00", "static/mp3/2.mp3"),
        ]
    assert albums.suggest_albums(catalog.where("false"), vectors, profiles, counts).isEmpty()
    assert albums.suggest_albums(catalog, vectors, profiles.where("false"), counts).isEmpty()
