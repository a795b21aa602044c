"""Shared pieces of the DuckDB SQL that the tests compare jobs against.

Each job module keeps its own full statement beside its code; these are the
expressions they have in common, over views named after the service's tables.
"""


def rel_path_sql(col: str) -> str:
    return f"CASE WHEN strpos({col}, 'corpus/') > 0 THEN substr({col}, strpos({col}, 'corpus/') + 7) END"


IS_JSON_OBJECT_SQL = (
    "coalesce(CASE WHEN json_valid(metadata) THEN json_type(CASE WHEN json_valid(metadata) "
    "THEN metadata END) = 'OBJECT' END, false)"
)


def tag_sql(field: str) -> str:
    return f"CASE WHEN {IS_JSON_OBJECT_SQL} THEN json_extract_string(CASE WHEN json_valid(metadata) THEN metadata END, '$.{field}') END"


FEATURE_VECTORS_CTE = f"""
fv_raw AS (
    SELECT _id.oid AS oid, file_name, {rel_path_sql('file_name')} AS rel_path,
           len(flatten(mfcc)) AS n_items,
           list_concat(list_slice(flatten(mfcc), 1, 20),
                       [spectral_centroid[1][1], zero_crossing_rate[1][1]]) AS features
    FROM feature_docs
),
fv AS (
    SELECT oid, file_name, rel_path, features FROM fv_raw
    WHERE n_items >= 20 AND len(features) = 22
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
)"""

_STDS = ", ".join(f"stddev_samp(features[{d}])" for d in range(1, 23))

SCALED_CTE = (
    FEATURE_VECTORS_CTE
    + f""",
fv_std AS (SELECT [{_STDS}] AS s FROM fv),
scaled AS (
    SELECT oid, file_name, rel_path,
           list_transform(range(1, 23), lambda i: CASE WHEN s[i] IS NULL OR s[i] = 0 THEN 0.0
                                                      ELSE features[i] / s[i] END) AS scaled
    FROM fv, fv_std
)"""
)

TRACK_VECTORS_CTE = (
    SCALED_CTE
    + """,
cat_files AS (SELECT DISTINCT track_id, file FROM track_catalog WHERE file IS NOT NULL),
tv AS (
    SELECT c.track_id, max(s.oid) AS oid, arg_max(s.scaled, s.oid) AS vector
    FROM cat_files c JOIN scaled s ON c.file = s.rel_path
    GROUP BY c.track_id
)"""
)


def angular_sql(a: str, b: str) -> str:
    na, nb = f"sqrt(list_dot_product({a}, {a}))", f"sqrt(list_dot_product({b}, {b}))"
    cos = f"CASE WHEN {na} = 0 OR {nb} = 0 THEN 0.0 ELSE list_dot_product({a}, {b}) / ({na} * {nb}) END"
    return f"sqrt(greatest(0.0, 2.0 - 2.0 * ({cos})))"


SIMILAR_TRACKS_CTE = (
    TRACK_VECTORS_CTE
    + f""",
pairs AS (
    SELECT a.track_id AS query_id, b.track_id, {angular_sql('a.vector', 'b.vector')} AS distance
    FROM tv a JOIN tv b ON a.track_id <> b.track_id
),
ranked AS (
    SELECT query_id, track_id, distance,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, track_id) AS rank
    FROM pairs
),
nb AS (SELECT query_id, CAST(rank AS INTEGER) AS rank, track_id, distance FROM ranked WHERE rank <= 5)"""
)
