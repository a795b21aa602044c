"""Jobs over the audio corpus (``audio_files``, a binary-file listing) and the
extraction log (``processed_files``): listing, decoding, features, tags, rejections,
full and incremental extraction, and re-encoding."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracklens import schemas
from tracklens.functions.paths import has_suffix, rel_path
from tracklens.operators import audio as A
from tracklens.operators import frames as FR
from tracklens.operators import id3
from tracklens.operators.numbering import number_rows
from tracklens.session import prepare, work_dir
from tracklens.sources.tables import read_table
from tracklens.sources.versions import committed_versions, next_version, read_latest, write_version


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audio_files")


def _suffix_sql(col: str, suffix: str) -> str:
    return f"ends_with(regexp_extract({col}, '[^/]*$'), '{suffix}')"


_REL_SQL = "CASE WHEN strpos(path, 'corpus/') > 0 THEN substr(path, strpos(path, 'corpus/') + 7) END"


# ---------------------------------------------------------------- listing


def scan_audio_files(spark: SparkSession, root: str, suffix: str = ".mp3") -> DataFrame:
    """Corpus files of one suffix, with relative path and numbered folder."""
    return A.scan_audio_files(_files(spark, root), suffix)


SCAN_AUDIO_FILES_SQL = f"""
SELECT path, {_REL_SQL} AS rel_path,
       CASE WHEN regexp_matches({_REL_SQL}, '^[0-9]{{3}}/') THEN CAST(substr({_REL_SQL}, 1, 3) AS INTEGER) END AS shard,
       length, modification_time
FROM audio_files WHERE {_suffix_sql('path', '.mp3')}
"""


def select_shards(spark: SparkSession, root: str, n: int = 2, suffix: str = ".mp3") -> DataFrame:
    """Corpus files of one suffix in the folders 000 .. n-1."""
    return A.select_shards(_files(spark, root), n, suffix)


SELECT_SHARDS_SQL = f"""
SELECT path, shard, length, modification_time FROM ({SCAN_AUDIO_FILES_SQL}) WHERE shard < 2
"""


# ---------------------------------------------------------------- decoding and features


def decode_audio(spark: SparkSession, root: str) -> DataFrame:
    """Mono samples of every decodable file at its native rate."""
    prepare(spark)
    return A.decode_audio(_files(spark, root))


def frame_mfcc(spark: SparkSession, root: str) -> DataFrame:
    """20 MFCCs per frame of every decodable file."""
    prepare(spark)
    return A.frame_features(_files(spark, root), features=("mfcc",)).select("path", "frame_idx", "mfcc")


def spectral_centroid_frames(spark: SparkSession, root: str) -> DataFrame:
    """Spectral centroid in Hz per frame of every decodable file."""
    prepare(spark)
    return A.frame_features(_files(spark, root), features=("centroid",)).select("path", "frame_idx", "centroid")


def zero_crossing_rate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Zero-crossing rate per frame of every decodable file."""
    prepare(spark)
    return A.frame_features(_files(spark, root), features=("zcr",)).select("path", "frame_idx", "zcr")


def extract_tags(spark: SparkSession, root: str) -> DataFrame:
    """Title, artist, album, genre and length tags of every file."""
    prepare(spark)
    return A.extract_tags(_files(spark, root))


def rejected_files(
    spark: SparkSession, root: str, suffix: str = ".mp3", k: int = 19, counts_out: str | None = None
) -> DataFrame:
    """Files of one suffix that extraction cannot use, with their reason.

    The accepted and rejected file counts are written to ``counts_out`` (a new
    version), from the same checkpointed rejection table.
    """
    prepare(spark)
    files = _files(spark, root).where(has_suffix("path", suffix))
    rejected = A.rejected_files(files, suffix, k).checkpoint()
    total, n_rejected = files.count(), rejected.count()
    counts = spark.createDataFrame([(total - n_rejected, n_rejected)], "accepted long, rejected long")
    write_version(counts, counts_out or work_dir(spark, "rejected_file_counts"))
    return rejected


# ---------------------------------------------------------------- reruns


def plan_reruns(files: DataFrame, log: DataFrame, suffix: str = ".mp3") -> DataFrame:
    """(path, action) for files a rerun must extract, and logged paths now gone.

    'new': the log never saw the path; 'retry': logged with this size and time but
    never ok; 'changed': the file differs from every logged version; 'drop': logged
    but no longer in the corpus. Current files (an ok row with this size and time)
    give no row.
    """
    f = files.where(has_suffix("path", suffix)).select("path", "length", "modification_time")
    lg = log.where(has_suffix("path", suffix)).select("path", "length", "modification_time", "status").distinct()
    seen = lg.select("path").distinct().withColumn("_seen", F.lit(True))
    matched = (
        lg.join(f.select("path", "length", "modification_time"), ["path", "length", "modification_time"])
        .groupBy("path")
        .agg(F.max(F.col("status") == "ok").alias("_ok"))
    )
    actions = (
        f.select("path")
        .join(seen, "path", "left")
        .join(matched, "path", "left")
        .select(
            "path",
            F.when(F.col("_seen").isNull(), "new")
            .when(F.col("_ok"), None)
            .when(F.col("_ok") == F.lit(False), "retry")
            .otherwise("changed")
            .alias("action"),
        )
        .where(F.col("action").isNotNull())
    )
    dropped = lg.select("path").distinct().join(f.select("path"), "path", "left_anti").withColumn("action", F.lit("drop"))
    return actions.unionByName(dropped)


def files_to_extract(spark: SparkSession, root: str, suffix: str = ".mp3") -> DataFrame:
    """Which corpus files a rerun must extract, and which logged files are gone."""
    return plan_reruns(_files(spark, root), read_table(spark, root, "processed_files"), suffix)


FILES_TO_EXTRACT_SQL = f"""
WITH f AS (SELECT path, length, modification_time FROM audio_files WHERE {_suffix_sql('path', '.mp3')}),
l AS (SELECT DISTINCT path, length, modification_time, status FROM processed_files
      WHERE {_suffix_sql('path', '.mp3')}),
m AS (SELECT l.path, bool_or(l.status = 'ok') AS ok FROM l JOIN f USING (path, length, modification_time)
      GROUP BY l.path),
a AS (
    SELECT f.path,
           CASE WHEN f.path NOT IN (SELECT path FROM l) THEN 'new'
                WHEN m.ok THEN NULL WHEN m.ok = false THEN 'retry' ELSE 'changed' END AS action
    FROM f LEFT JOIN m ON f.path = m.path
)
SELECT path, action FROM a WHERE action IS NOT NULL
UNION ALL
SELECT DISTINCT path, 'drop' AS action FROM l WHERE path NOT IN (SELECT path FROM f)
"""


# ---------------------------------------------------------------- extraction


def run_extraction(files: DataFrame, staging: str, k: int = 19, decoder=None) -> DataFrame:
    """Decode every file once and store its frames or its rejection as a new version
    of ``staging``; returns the stored pass table."""
    return files.sparkSession.read.parquet(write_version(A.extraction_pass(files, k, decoder), staging))


def extract_frames(
    spark: SparkSession,
    root: str,
    suffix: str = ".mp3",
    k: int = 19,
    target: str | None = None,
    decoder=None,
) -> DataFrame:
    """Store per-frame features of every usable file of one suffix.

    Writes new versions of ``<target>/frames`` (one row per path and frame),
    ``<target>/rejected`` (path, reason, length) and ``<target>/counts`` (accepted
    and rejected files), from one decode per file; readers take the latest
    version, so a rerun never duplicates frames.
    """
    prepare(spark)
    target = target or work_dir(spark, "extracted_frames")
    files = _files(spark, root).where(has_suffix("path", suffix))
    passed = run_extraction(files, f"{target}/pass", k, decoder)
    # File counts are observed on the same pass that writes the frames table.
    observed = Observation("extraction")
    frames = passed.observe(
        observed,
        # An accepted file has exactly one frame 0; a rejected file is one row.
        F.count(F.when(F.col("reason").isNull() & (F.col("frame_idx") == 0), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    )
    frames_path = write_version(
        frames.where(F.col("reason").isNull()).select("path", "frame_idx", "mfcc", "centroid", "zcr"), f"{target}/frames"
    )
    counts = observed.get
    write_version(passed.where(F.col("reason").isNotNull()).select("path", "reason", "length"), f"{target}/rejected")
    write_version(
        spark.createDataFrame([(int(counts["accepted"]), int(counts["rejected"]))], "accepted long, rejected long"),
        f"{target}/counts",
    )
    return spark.read.parquet(frames_path)


def extraction_counts(target: str, spark: SparkSession) -> dict:
    """Accepted and rejected file counts of a stored extraction, as observed on its pass."""
    return read_latest(spark, f"{target}/counts").first().asDict()


def numbered_frames(passed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted files of a stored extraction pass, numbered densely (exact, no hash
    collisions) so the frame operators can key tracks by a long id; and their frames."""
    accepted = passed.where(F.col("reason").isNull())
    files = number_rows(accepted.where(F.col("frame_idx") == 0).select("path", "metadata"), ["path"], out="track_id")
    frames = accepted.join(files.select("path", "track_id"), "path")
    return files, frames.select("track_id", "frame_idx", "mfcc", "centroid", "zcr")


def documents_from_pass(passed: DataFrame, k: int | None = None, threshold: float = 0.95, run_second: int | None = None) -> DataFrame:
    """Feature documents from a stored extraction pass.

    k is chosen from the pooled frames of the pass unless given. Each document's oid is
    the run's second (8 hex digits) followed by the file's number (16 hex digits), so
    later runs sort later.
    """
    files, frames = numbered_frames(passed)
    if k is None:
        k = FR.components_for(frames, threshold)
    docs = FR.frames_to_documents(frames, k)
    second = int(time.time()) if run_second is None else run_second
    oid = F.concat(F.lpad(F.lit(format(second, "x")), 8, "0"), F.lpad(F.hex("track_id"), 16, "0")).cast("string")
    return docs.join(files, "track_id").select(
        F.struct(F.lower(oid).alias("oid")).alias("_id"),
        F.regexp_replace("path", "^file:", "").alias("file_name"),
        "mfcc",
        "spectral_centroid",
        "zero_crossing_rate",
        "metadata",
    )


def extract_track_features(
    spark: SparkSession,
    root: str,
    suffix: str = ".wav",
    k: int | None = None,
    target: str | None = None,
    decoder=None,
) -> DataFrame:
    """The corpus as stored feature documents, one per usable file.

    The built-in decoder reads WAV, so ``.wav`` is the default suffix here; MP3
    needs a decoder. k is chosen from the pooled frames unless given, as the
    extraction's first pass does.
    """
    prepare(spark)
    target = target or work_dir(spark, "track_features")
    files = _files(spark, root).where(has_suffix("path", suffix))
    probe_k = 1 if k is None else k
    passed = run_extraction(files, f"{target}/pass", probe_k, decoder)
    docs = documents_from_pass(passed, k)
    return spark.read.parquet(write_version(docs, f"{target}/documents"))


# ---------------------------------------------------------------- incremental extraction


class ExtractionState:
    """A documents table keyed by relative path and an extraction log, each kept as
    numbered versions under one folder; a run reads the latest committed version
    and commits the next, so a stopped run leaves the state as it was."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str, v: int) -> str:
        return f"{self.folder}/{name}/v={v}"

    def version(self) -> int:
        """The latest version committed for both the documents and the log (-1 for none)."""
        docs = set(committed_versions(self.spark, f"{self.folder}/docs"))
        both = [v for v in committed_versions(self.spark, f"{self.folder}/log") if v in docs]
        return both[-1] if both else -1

    def read(self) -> tuple[DataFrame, DataFrame]:
        v = self.version()
        docs = self.spark.read.schema(schemas.FEATURE_DOCS).parquet(self._path("docs", v))
        log = self.spark.read.schema(schemas.PROCESSED_FILES).parquet(self._path("log", v))
        return docs, log

    def commit(self, docs: DataFrame, log: DataFrame) -> int:
        """Write both tables as a version number neither has used yet."""
        v = max(next_version(self.spark, f"{self.folder}/docs"), next_version(self.spark, f"{self.folder}/log"))
        docs.write.mode("errorifexists").parquet(self._path("docs", v))
        log.write.mode("errorifexists").parquet(self._path("log", v))
        return v

    def initialise(self, docs: DataFrame, log: DataFrame) -> None:
        if self.version() < 0:
            self.commit(docs.select(*schemas.FEATURE_DOCS.fieldNames()), log.select(*schemas.PROCESSED_FILES.fieldNames()))


def incremental_run(
    files: DataFrame, state: ExtractionState, suffix: str = ".mp3", k: int = 19, decoder=None
) -> DataFrame:
    """One rerun of extraction against a stored state; returns (path, action, status)."""
    spark = files.sparkSession
    docs, log = state.read()
    plan = plan_reruns(files, log, suffix).checkpoint()
    with_suffix = files.where(has_suffix("path", suffix))
    todo = with_suffix.join(plan.where(F.col("action") != "drop").select("path"), "path", "left_semi")
    staging = f"{state.folder}/staging/{int(time.time() * 1000)}"
    passed = run_extraction(todo, staging, k, decoder)
    new_docs = documents_from_pass(passed, k).checkpoint()
    outcomes = passed.groupBy("path").agg(F.first("reason", ignorenulls=True).alias("reason"))
    # Documents of every re-extracted or dropped path are removed, then the new
    # ones added: a changed file's old document is replaced, never duplicated.
    # A dropped path's document stays while another mount still lists the same file.
    again = plan.where(F.col("action") != "drop").select(rel_path("path").alias("_rel"))
    gone = plan.where(F.col("action") == "drop").select(rel_path("path").alias("_rel"))
    listed = with_suffix.select(rel_path("path").alias("_rel"))
    # So does the document of a file that is current under one mount when a retry under another fails.
    current = with_suffix.join(plan, "path", "left_anti").select(rel_path("path").alias("_rel"))
    renewed = new_docs.select(rel_path("file_name").alias("_rel"))
    touched = again.unionByName(gone.join(listed, "_rel", "left_anti")).join(
        current.join(renewed, "_rel", "left_anti"), "_rel", "left_anti"
    )
    kept = docs.join(touched, rel_path("file_name") == F.col("_rel"), "left_anti")
    merged = kept.unionByName(new_docs.select(*schemas.FEATURE_DOCS.fieldNames()))
    now = datetime.now(timezone.utc)
    attempts = (
        todo.select("path", "length", "modification_time")
        .join(outcomes, "path", "left")
        .select(
            "path",
            "length",
            "modification_time",
            F.when(F.col("reason").isNull(), "ok").otherwise("error").alias("status"),
            F.col("reason").alias("error"),
            F.lit(now).cast("timestamp").alias("processed_at"),
        )
    )
    dropped = plan.where(F.col("action") == "drop").select("path")
    new_log = log.join(dropped, "path", "left_anti").unionByName(attempts)
    state.commit(merged, new_log)
    extracted = plan.where(F.col("action") != "drop").join(outcomes, "path", "left").select(
        "path", "action", F.coalesce(F.col("reason"), F.lit("ok")).alias("status")
    )
    skipped = (
        with_suffix.select("path")
        .join(plan.select("path"), "path", "left_anti")
        .select("path", F.lit("skip").alias("action"), F.lit("ok").alias("status"))
    )
    removed = dropped.select("path", F.lit("drop").alias("action"), F.lit("removed").alias("status"))
    result = extracted.unionByName(skipped).unionByName(removed)
    return result.checkpoint()


def incremental_extract(
    spark: SparkSession,
    root: str,
    suffix: str = ".mp3",
    k: int = 19,
    state_dir: str | None = None,
    decoder=None,
) -> DataFrame:
    """Rerun extraction over the corpus against the stored documents and log.

    The state starts from ``feature_docs`` and ``processed_files`` and lives under
    ``state_dir``; running again with the same folder continues from it.
    """
    prepare(spark)
    state = ExtractionState(spark, state_dir or work_dir(spark, "extraction_state"))
    state.initialise(read_table(spark, root, "feature_docs"), read_table(spark, root, "processed_files"))
    return incremental_run(_files(spark, root), state, suffix, k, decoder)


# ---------------------------------------------------------------- tags on documents


def attach_file_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the tags of its own audio file, matched by relative path.

    Of a file listed under several mounts, the first tagged copy by path counts.
    """
    prepare(spark)
    docs = read_table(spark, root, "feature_docs").select(
        F.col("_id.oid").alias("oid"), rel_path("file_name").alias("rel_path")
    )
    tags = (
        A.extract_tags(_files(spark, root))
        .groupBy(rel_path("path").alias("rel_path"))
        .agg(F.min_by(F.struct("has_tags", *id3.FIELDS), F.struct(~F.col("has_tags"), "path")).alias("_t"))
        .select("rel_path", "_t.*")
    )
    joined = docs.join(tags, "rel_path", "left")
    return joined.select(
        "oid",
        "rel_path",
        F.coalesce(F.col("has_tags"), F.lit(False)).alias("has_tags"),
        *[F.when(F.col("has_tags"), F.col(n)).alias(n) for n in id3.FIELDS],
    )


# ---------------------------------------------------------------- compression


def compress_corpus(
    spark: SparkSession, root: str, target_kbps: int = 64, target: str | None = None, encoder=None, decoder=None
) -> DataFrame:
    """Re-encode every file at ``target_kbps`` into a new table; the input is read only.

    The table (with the new bytes) is written as a new version of ``target``; the
    result lists each file's old and new size, rate and whether its tags survived.
    """
    prepare(spark)
    target = target or work_dir(spark, "compressed_corpus")
    files = _files(spark, root)
    out = spark.read.parquet(write_version(A.transcode(files, target_kbps, decoder, encoder), target))
    before = A.extract_tags(files).select("path", F.struct(*id3.FIELDS).alias("_before"))
    after = A.extract_tags(out.where(F.col("content").isNotNull())).select("path", F.struct(*id3.FIELDS).alias("_after"))
    sizes = files.select("path", F.col("length").alias("original_length"))
    return (
        out.select("path", "sample_rate", "bitrate_kbps", "length", "error")
        .join(sizes, "path")
        .join(before, "path", "left")
        .join(after, "path", "left")
        .select(
            "path",
            "original_length",
            "length",
            "sample_rate",
            "bitrate_kbps",
            (F.col("_after").isNotNull() & (F.col("_before") == F.col("_after"))).alias("tags_kept"),
            "error",
        )
    )


# ---------------------------------------------------------------- log summary


def error_kind(error: str = "error"):
    """The message of a logged error without its file path: the text after the
    first ': ' (the whole message when there is none); NULL for no error."""
    tail = F.regexp_extract(F.col(error), r"^[^:]*: (.*)$", 1)
    return F.when(F.col(error).isNull(), None).when(tail == "", F.col(error)).otherwise(tail)


def extraction_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Extraction attempts per UTC day, status and kind of error, with the number of
    distinct files, from the extraction log."""
    log = read_table(spark, root, "processed_files")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("processed_at") / F.lit(86400)).cast("int"))
    return (
        log.select(day.alias("day"), "status", error_kind().alias("error_kind"), "path")
        .groupBy("day", "status", "error_kind")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("path").alias("files"))
    )


EXTRACTION_LOG_SUMMARY_SQL = """
WITH l AS (
    SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(processed_at) / 86400) AS INTEGER) AS DATE) AS day,
           status,
           CASE WHEN error IS NULL THEN NULL
                WHEN regexp_extract(error, '^[^:]*: (.*)$', 1) = '' THEN error
                ELSE regexp_extract(error, '^[^:]*: (.*)$', 1) END AS error_kind,
           path
    FROM processed_files
)
SELECT day, status, error_kind, count(*) AS attempts, count(DISTINCT path) AS files
FROM l GROUP BY day, status, error_kind
"""


def extraction_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each extraction run did with its files, read back from the run log.

    A file counts once per run, by its latest row: of rows at the same time the best
    status wins, then the smallest reason.
    """
    log = read_table(spark, root, "extraction_runs")
    order = F.array_position(F.array(F.lit("ok"), F.lit("rejected"), F.lit("skipped")), F.col("status"))
    last = F.struct(
        (-F.unix_micros("logged_at")).alias("age"), order.alias("status"), F.col("reason").isNull().alias("none"), "reason"
    )
    files = log.where(order > 0).groupBy("run_id", "path").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.min(last).alias("last")
    )
    kinds = files.groupBy("run_id", "last.status", "last.none", "last.reason").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.count("*").alias("files")
    )
    with_status = lambda n: F.coalesce(F.sum(F.when(F.col("status") == n, F.col("files"))), F.lit(0))
    rejected = F.collect_list(F.when(F.col("status") == 2, F.struct("none", "reason", "files")))
    reasons = F.transform(F.array_sort(rejected), lambda r: F.struct(r["reason"].alias("reason"), r["files"].alias("files")))
    return kinds.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("files").alias("files"),
        with_status(1).alias("accepted"),
        with_status(2).alias("rejected"),
        with_status(3).alias("skipped"),
        reasons.alias("reasons"),
    )
