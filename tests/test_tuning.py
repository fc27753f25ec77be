"""Search planning, candidate draws and trial scores."""

from __future__ import annotations

import itertools

from conftest import tables_dir
from patchframe.plans import modeling, tuning


def _key(values):
    return tuple(sorted(values.items()))


def test_resumed_search_never_repeats_completed_trials_or_configs(spark):
    folder = tables_dir("sf0.01")
    current = tuning.trials(spark, folder).collect()
    for name in sorted({r.search_name for r in current}):
        done = {r.trial_id: r for r in current if r.search_name == name and r.status == "COMPLETED"}
        completed, todo = modeling.plan_search(spark, folder, name, trials_count=8)
        assert {r.trial_id for r in completed} == set(done)
        ids = [t for t, _ in todo]
        assert not set(ids) & set(done) and len(ids) == len(set(ids))
        configs = [_key(r.hp_values) for r in completed] + [_key(v) for _, v in todo]
        assert len(configs) == len(set(configs))
        assert len(completed) + len(todo) >= 8


def test_best_configurations_take_as_many_jobs_for_many_searches(spark, monkeypatch):
    def found(searches: int):
        trials = [(f"{task}-{i}", str(t), "COMPLETED", i + t / 10, {"filters": float(8 * i + t)})
                  for task in modeling.TASKS for i in range(1, searches + 1) for t in range(3)]
        done = spark.createDataFrame(trials, "search_name string, trial_id string, status string, score double, hp_values map<string,double>")
        runs = spark.createDataFrame([(t[0], t[0].split("-")[0]) for t in trials], "search_name string, task string")
        monkeypatch.setattr(modeling, "trials", lambda *_: done)
        monkeypatch.setattr(modeling, "table", lambda *_: runs)
        group = f"best of {searches}"
        spark.sparkContext.setJobGroup(group, group)
        best = modeling.best_configurations(spark, "")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return best, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    (few, jobs), (many, more_jobs) = found(1), found(12)
    assert few == {task: {"filters": 10} for task in modeling.TASKS}
    assert many == {task: {"filters": 98} for task in modeling.TASKS}
    assert more_jobs <= jobs + 2
