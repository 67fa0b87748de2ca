"""Finish stopped recognition runs on disk, so that a second stop loses no finished stage.

A store folder holds what resuming adds to the saved runs:

* `lines/stage=<stage>/attempt=<id>`: the lines of a stage, for all runs that reached it;
* `commits`: one row per run and stage, written only after the lines of the attempt it names;
* `reports/<id>`: `malformed` lines and the runs to `rescore`, of each resume.

Lines of an attempt without a commit are leftovers of a stop.  They are never read, and
the next resume writes the stage anew in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.plans import stages
from nearvote.session import job_folder
from nearvote.sources.folders import file_system

LINES = "run_id bigint, line_no bigint, value string"
COMMITS = "run_id bigint, stage string, committed_at timestamp, attempt string"


def committed_only(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Lines of committed stages: run_id, stage, line_no, value."""
    marks = commits.select("run_id", "stage").distinct()
    return lines.join(marks, ["run_id", "stage"], "left_semi").select("run_id", "stage", F.col("line_no").cast("bigint"), "value")


def stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The committed lines and the commits of a store; both are empty if it is new."""
    path = f"{folder}/commits"
    fs, at = file_system(spark, path)
    commits = spark.read.schema(COMMITS).parquet(path) if fs.exists(at(path)) else spark.createDataFrame([], COMMITS)
    # one attempt per stage and resume, however many runs there are
    paths = [_attempt(folder, row.stage, row.attempt) for row in commits.select("stage", "attempt").distinct().collect()]
    layout = f"{LINES}, stage string, attempt string"
    if not paths:
        return spark.createDataFrame([], layout).drop("attempt"), commits
    lines = spark.read.schema(layout).option("basePath", f"{folder}/lines").parquet(*paths)
    return lines.join(commits, ["run_id", "stage", "attempt"], "left_semi").drop("attempt"), commits


def _attempt(folder: str, stage: str, attempt: str) -> str:
    return f"{folder}/lines/stage={stage}/attempt={attempt}"


def _tabbed(*fields: str) -> F.Column:
    return F.concat_ws("\t", *[F.col(f).cast("string") for f in fields]).alias("value")


def next_lines(lines: DataFrame, commits: DataFrame, done: str) -> DataFrame:
    """Lines of the stage after `done` for the runs whose latest commit is `done`."""
    if done == "name_sd":
        ranked = stages.rank_scores(stages.committed_lines(lines, commits, done))
        return ranked.select("run_id", F.col("rank").alias("line_no"), _tabbed("label", "similarity"))
    if done == "name_sd_sorted":
        votes = stages.first_k(stages.sorted_lines(lines, commits))
        place = F.row_number().over(Window.partitionBy("run_id").orderBy("label")).cast("bigint")
        return votes.select("run_id", place.alias("line_no"), _tabbed("label", "avg_similarity", "votes"))
    won = stages.last_result(stages.vote_lines(lines, commits))
    return won.select("run_id", F.lit(1).cast("bigint").alias("line_no"), F.col("prediction").alias("value"))


def finish_runs(lines: DataFrame, commits: DataFrame, folder: str, *, until: str = stages.STAGES[-1]) -> None:
    """Write and commit every remaining stage of each run, up to stage `until`, into the store `folder`.

    The store may hold finished stages of an earlier resume; runs go on from those.
    """
    spark = lines.sparkSession
    saved, marks = committed_only(lines, commits), commits.select("run_id", "stage", "committed_at")
    report = f"{folder}/reports/{uuid.uuid4().hex}"
    bad = stages.parsed_lines(saved).filter(~F.col("valid"))
    bad.select("run_id", "stage", "line_no", "value").write.parquet(f"{report}/malformed")
    lines.select("run_id").distinct().join(marks, "run_id", "left_anti").write.parquet(f"{report}/rescore")
    for done, stage in zip(stages.STAGES, stages.STAGES[1:stages.STAGES.index(until) + 1]):
        added, added_marks = stored(spark, folder)
        attempt = uuid.uuid4().hex
        path = _attempt(folder, stage, attempt)
        next_lines(saved.unionByName(added), marks.unionByName(added_marks.drop("attempt")), done).write.parquet(path)
        runs = spark.read.schema(LINES).parquet(path).select("run_id").distinct()
        commit = runs.select("run_id", F.lit(stage).alias("stage"), F.current_timestamp().alias("committed_at"), F.lit(attempt).alias("attempt"))
        commit.write.mode("append").parquet(f"{folder}/commits")


def stored_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that resuming wrote, parsed: run_id, stage, position, label, number, votes."""
    parsed = stages.parsed_lines(stored(spark, folder)[0])
    return parsed.select("run_id", "stage", F.col("line_no").alias("position"), F.col("_raw1").alias("label"), "number", "votes")


def run_predictions(lines: DataFrame, commits: DataFrame, folder: str) -> DataFrame:
    """run_id, resumed_from and prediction of every run, once `finish_runs` has filled the store."""
    decided = stages.committed_lines(lines, commits, "last_res").filter("valid").groupBy("run_id")
    decided = decided.agg(F.min_by("field1", "line_no").alias("prediction"))
    added = stored_stage_rows(lines.sparkSession, folder).filter("stage = 'last_res'").select("run_id", F.col("label").alias("prediction"))
    runs = lines.select("run_id").union(commits.select("run_id")).distinct()
    latest = stages.latest_commits(commits).select("run_id", F.col("last_committed").alias("resumed_from"))
    return runs.join(latest, "run_id", "left").join(decided.unionByName(added), "run_id", "left")


def resumed_run_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Finish every stopped run in a fresh store and return the lines now stored there."""
    folder = job_folder(spark, "resumed")
    finish_runs(*stages.saved_runs(spark, tables), folder)
    return stored_stage_rows(spark, folder)
