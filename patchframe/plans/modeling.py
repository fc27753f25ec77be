"""Training, search, refit, retrain and scoring jobs.

Every job trains on the labelled main images of the standard split
(train rows), validates on the val rows after each epoch, and returns its
learning history.  Trained tensors go to a model store under the shared
folder, keyed by model name; its path is the history's ``model_store``
column.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.functions import nn
from patchframe.functions.draws import DEFAULT_SEED
from patchframe.operators import labels as L
from patchframe.operators import metrics as M
from patchframe.operators import split as S
from patchframe.operators import train as TR
from patchframe.operators import tuning as TU
from patchframe.plans.common import labels, pixels, table, trials, write_parquet
from patchframe.plans.evaluation import pseudo_labels
from patchframe.session import new_output_dir
from patchframe.sources import model_store

TASKS = {"is_cancerous": 1, "cell_type": 4}
TASK_TITLES = {"is_cancerous": "Is Cancerous", "cell_type": "Cell Type"}
PRESET_TITLES = {"baseline_nn": "Dense baseline", "deep_mlp": "Deep MLP", "cnn": "CNN augmented",
                 "cnn_tuned": "CNN tuned"}

HISTORY_COLUMNS = ["model_name", "task", "epoch", "loss", "accuracy", "val_loss", "val_accuracy"]


def training_set(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled main images with their split, written once.

    The labelled images are decoded and written first; the split is ranked
    on narrow rows (name, patient, labels) of that table and the pixels are
    joined back afterwards, so every file is decoded once and the wide rows
    are shuffled once.
    """
    lab = L.main_labels(labels(spark, tables_dir))
    images = write_parquet(spark, L.attach_images(lab, pixels(spark, tables_dir)).where("has_image").select(
        "image_name", "patient_id", "cell_type", "is_cancerous", "pixels"), "labelled_images")
    narrow = images.select("image_name", "patient_id", "cell_type", "is_cancerous")
    assigned = S.train_val_test_split(narrow, "patient_id", seed)
    joined = assigned.join(images.select("image_name", "pixels"), "image_name")
    return write_parquet(spark, joined, "training_set")


def _split_rows(data: DataFrame, split: str) -> DataFrame:
    """Rows of one split with both task labels, for models that name their label column."""
    return data.where(F.col("split") == split).select("image_name", *TASKS, "pixels")


def _model_name(preset: str, task: str) -> str:
    return f"{PRESET_TITLES.get(preset, preset)} ({TASK_TITLES[task]})"


def _history(spark, history: list[dict], names: dict, tasks: dict, store: str | None = None) -> DataFrame:
    """Learning history rows; ``model_store`` names the store holding the trained models."""
    frame = TR.history_frame(spark, history)
    lookup = spark.createDataFrame([(k, names[k], tasks[k]) for k in names],
                                   "model string, model_name string, task string")
    return frame.join(lookup, "model").select(*HISTORY_COLUMNS, F.lit(store).cast("string").alias("model_store"))


def _save(spark: SparkSession, models: dict, names: dict) -> str:
    path = new_output_dir(spark, "model_store")
    model_store.save_models(TR.model_rows(spark, models, names), path)
    return path


def train_presets(spark: SparkSession, data: DataFrame, presets: dict[str, dict], augment: bool,
                  epochs: int = 10, seed: int = DEFAULT_SEED) -> tuple[DataFrame, dict]:
    """Train presets, each with its model options by task, for both tasks; return (history, models by preset and task).

    All models train in the same passes over the training rows, each reading its own label
    column.  A preset's models are the same whichever presets train with it.
    """
    names, tasks, candidates = {}, {}, {}
    for preset, options in presets.items():
        for place, (task, classes) in enumerate(sorted(TASKS.items())):
            spec = nn.build_spec(preset, classes, **options.get(task, {}))
            key = f"{preset}:{task}"
            candidates[key] = {"spec": spec, "params": nn.init_params(spec, seed), "label": task, "place": place}
            names[key] = _model_name(preset, task)
            tasks[key] = task
    models, history = TR.fit(spark, _split_rows(data, "train"), candidates, epochs=epochs, seed=seed,
                             augment=augment, validation=_split_rows(data, "val"))
    trained = {preset: {task: models[f"{preset}:{task}"] for task in TASKS} for preset in presets}
    store = _save(spark, models, names)
    return _history(spark, history, names, tasks, store), trained


def train_preset(spark: SparkSession, tables_dir: str, preset: str, augment: bool,
                 epochs: int = 10, seed: int = DEFAULT_SEED, data: DataFrame | None = None,
                 hp: dict | None = None) -> tuple[DataFrame, dict]:
    """Train one preset for both tasks; return (history, trained models by task)."""
    data = data if data is not None else training_set(spark, tables_dir, seed)
    history, trained = train_presets(spark, data, {preset: hp or {}}, augment, epochs, seed)
    return history, trained[preset]


def train_baseline_nn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 128/64 dense network, no augmentation, both tasks."""
    return train_preset(spark, tables_dir, "baseline_nn", augment=False)[0]


def train_deep_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 256/128 dense network with input dropout, no augmentation, both tasks."""
    return train_preset(spark, tables_dir, "deep_mlp", augment=False)[0]


def train_cnn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-block CNN on augmented training images, both tasks."""
    return train_preset(spark, tables_dir, "cnn", augment=True)[0]


def train_balanced_classes(spark: SparkSession, tables_dir: str, preset: str = "cnn", epochs: int = 10,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the cell type network plainly and with rare types weighing as much as common ones; compare per type.

    Both start from the same weights and train in the same passes.  A balanced image weighs
    (all images) / (types present * images of its type).
    """
    data = training_set(spark, tables_dir, seed)
    counts = {(r["split"], r["cell_type"]): r["count"] for r in data.groupBy("split", "cell_type").count().collect()}
    own = [counts.get(("train", k), 0) for k in range(TASKS["cell_type"])]
    present = sum(n > 0 for n in own)
    weights = {"plain": [1.0 if n else None for n in own], "balanced": [sum(own) / (present * n) if n else None for n in own]}
    spec = nn.build_spec(preset, TASKS["cell_type"])
    candidates = {name: {"spec": spec, "params": nn.init_params(spec, seed), "label": "cell_type",
                         "class_weights": [w or 0.0 for w in values]} for name, values in weights.items()}
    models, _ = TR.fit(spark, _split_rows(data, "train"), candidates, epochs=epochs, seed=seed, augment=True)
    guesses = TR.score(spark, models, _split_rows(data, "test")).select(
        F.col("model").alias("run_id"), F.lit("cell_type").alias("task"), F.col("label").alias("truth"),
        M.predict("probabilities").alias("prediction"))
    found = M.per_class_counts(M.confusion_counts(guesses)).select(
        F.col("run_id").alias("training"), F.col("k").alias("cell_type"), "precision", "recall", "f1")
    rows = [(name, k, w, own[k], counts.get(("test", k), 0)) for name, values in weights.items() for k, w in enumerate(values)]
    types = spark.createDataFrame(rows, "training string, cell_type int, weight double, train_images long, test_images long")
    return types.join(found, ["training", "cell_type"], "left").fillna(0.0, ["precision", "recall", "f1"])


#: Option of :func:`nn.build_spec` that each hyperparameter of a search sets.
HP_OPTIONS = {"filters": "filters", "filters_1": "filters", "filters_2": "filters_2", "kernel_size": "kernel",
              "units": "units", "dropout": "dropout", "learning_rate": "learning_rate"}


def model_options(values: dict) -> dict:
    """Model options from a trial's hyperparameter values; an unknown name fails.

    Searches that name no filters call those of the first convolution ``units``.
    """
    options = HP_OPTIONS if {"filters", "filters_1"} & set(values) else HP_OPTIONS | {"units": "filters"}
    unknown = sorted(set(values) - set(options))
    if unknown:
        raise ValueError(f"hyperparameters that no model option stands for: {unknown}")
    return {options[name]: value if name in ("dropout", "learning_rate") else int(value)
            for name, value in values.items() if value is not None}


def _search_task(spark: SparkSession, tables_dir: str, search_name: str) -> str:
    runs = table(spark, tables_dir, "model_runs")
    found = runs.where((F.col("search_name") == search_name) & F.col("task").isin(*TASKS)).agg(F.min("task")).first()[0]
    if found is None:
        raise ValueError(f"no run tells which task the search {search_name!r} is for")
    return found


SEARCH_OUT = T.StructType([
    T.StructField("search_name", T.StringType()),
    T.StructField("trial_id", T.StringType()),
    T.StructField("hp_values", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("executions", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("best_step", T.IntegerType()),
    T.StructField("source", T.StringType()),
])


def _config_key(values: dict | None) -> tuple:
    return tuple(sorted((k, round(float(v), 12)) for k, v in (values or {}).items() if v is not None))


def _next_trial_ids(recorded: list[str], count: int) -> list[str]:
    """``count`` new trial ids after the recorded ones, keeping their zero padding."""
    numeric = [t for t in recorded if t is not None and t.isdigit()]
    width = max((len(t) for t in numeric if t.startswith("0") and len(t) > 1), default=1)
    start = max((int(t) for t in numeric), default=-1) + 1
    return [str(start + i).zfill(width) for i in range(count)]


def plan_search(spark: SparkSession, tables_dir: str, search_name: str, trials_count: int = 5,
                seed: int = DEFAULT_SEED) -> tuple[list, list]:
    """(completed trial rows, trials to run as (trial_id, hp_values)) for resuming a search.

    Completed trials are kept as recorded.  Trials that never completed run
    again: with their recorded configuration when it is readable, else with a
    fresh draw.  New draws fill the search up to ``trials_count`` trials.
    Fresh draws never repeat a configuration the search already holds.  The
    lists hold one entry per trial of one search, a bounded, small set.
    """
    current = trials(spark, tables_dir).where(F.col("search_name") == search_name)
    records = table(spark, tables_dir, "trial_records").where(F.col("search_name") == search_name)
    completed = current.where(F.col("status") == "COMPLETED").select(
        "trial_id", "hp_values", "executions", "score", "best_step").collect()
    unfinished = TU.resume_search(records, current).join(
        current.select("trial_id", "hp_values"), "trial_id", "left").orderBy("trial_id").collect()
    taken = {_config_key(r["hp_values"]) for r in completed}
    taken |= {_config_key(r["hp_values"]) for r in unfinished if r["hp_values"]}
    recorded_ids = [r["trial_id"] for r in completed] + [r["trial_id"] for r in unfinished]
    new_ids = _next_trial_ids(recorded_ids, max(0, trials_count - len(recorded_ids)))
    need = [r["trial_id"] for r in unfinished if not r["hp_values"]] + new_ids
    space = TU.declared_space(trials(spark, tables_dir), search_name)
    draws = TU.search_candidates(spark, space, len(need) + len(taken), seed,
                                 tag=f"search:{search_name}").collect()
    fresh = []
    for row in draws:
        key = _config_key(row["hp_values"])
        if key not in taken:
            taken.add(key)
            fresh.append(dict(row["hp_values"]))
    if len(fresh) < len(need) - len(new_ids):
        raise ValueError(f"search {search_name!r} has no configuration left for its unreadable trials")
    todo = [(r["trial_id"], dict(r["hp_values"])) for r in unfinished if r["hp_values"]]
    todo += list(zip(need, fresh))
    return completed, todo


def random_search(spark: SparkSession, tables_dir: str, search_name: str | None = None,
                  trials_count: int = 5, executions: int = 3, epochs: int = 10,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Run or resume random searches; return every trial with its score.

    ``search_name`` names one search; by default every search stored in the
    trial records is resumed.  Each trial to run (see :func:`plan_search`)
    trains ``executions`` times.  The models of all searches train in the same passes
    over the data, in groups that one task can hold.  A trial's score is its best epoch's
    validation accuracy per execution, averaged over executions.  Completed
    trials are returned as recorded (``source`` 'recorded') and never trained
    again; the others come back with ``source`` 'trained'.

    The trials it trains are also written as trial documents, in the layout
    of the trial records, under the shared folder; appended to the trial
    record table they let a later resume skip them.
    """
    if search_name is not None:
        names = [search_name]
    else:
        names = [r[0] for r in table(spark, tables_dir, "trial_records").select("search_name")
                 .distinct().orderBy("search_name").collect()] or ["search"]
    plans = [(name, *plan_search(spark, tables_dir, name, trials_count, seed)) for name in names]
    out = spark.createDataFrame(
        [(name, r["trial_id"], r["hp_values"], r["executions"], r["score"], r["best_step"], "recorded")
         for name, completed, _ in plans for r in completed], SEARCH_OUT)
    todo = {name: trials_to_run for name, _, trials_to_run in plans if trials_to_run}
    if not todo:
        return out
    history = train_trials(spark, tables_dir, todo, executions, epochs, seed)
    for name, own in history.items():
        out = out.unionByName(_trained_trials(spark, tables_dir, name, todo[name], own))
    return out


def train_trials(spark: SparkSession, tables_dir: str, todo: dict[str, list], executions: int = 3, epochs: int = 10,
                 seed: int = DEFAULT_SEED) -> dict[str, list[dict]]:
    """Train the trials ``(trial_id, hp_values)`` of each search; return each search's learning history.

    The history's models are named ``trial_id:execution``.  A trial trains alike whichever
    searches run with it.
    """
    searches, candidates = list(todo), {}
    for number, name in enumerate(searches):
        task, own = _search_task(spark, tables_dir, name), {}
        for index, (trial_id, values) in enumerate(todo[name]):
            spec = nn.build_spec("cnn_tuned", TASKS[task], **model_options(values))
            own |= {f"{trial_id}:{e}": {"spec": spec, "label": task, "seed": seed + 1000 * e + index} for e in range(executions)}
        candidates |= {f"{number}/{key}": {**own[key], "place": place} for place, key in enumerate(sorted(own))}
    data = training_set(spark, tables_dir, seed)
    history: dict = {name: [] for name in searches}
    for group in TR.candidate_groups({key: c["spec"] for key, c in candidates.items()}, TR.FIT_WEIGHTS):
        started = {key: {**candidates[key], "params": nn.init_params(candidates[key]["spec"], candidates[key]["seed"])}
                   for key in group}
        for entry in TR.fit(spark, _split_rows(data, "train"), started, epochs=epochs, seed=seed, augment=True,
                            validation=_split_rows(data, "val"))[1]:
            number, model = entry["model"].split("/", 1)
            history[searches[int(number)]].append({**entry, "model": model})
    return history


def _trained_trials(spark: SparkSession, tables_dir: str, search_name: str, todo: list, history: list[dict]) -> DataFrame:
    """One search's trained trials with their scores; their trial documents are written."""
    hist = TR.history_frame(spark, history).select(
        F.split("model", ":")[0].alias("trial_id"), F.split("model", ":")[1].cast("int").alias("execution"),
        "epoch", "val_accuracy")
    per_exec = hist.groupBy("trial_id", "execution").agg(
        F.max("val_accuracy").alias("best"), F.max_by("epoch", "val_accuracy").alias("best_step"))
    per_trial = per_exec.groupBy("trial_id").agg(
        F.count("*").cast("int").alias("executions"), F.avg("best").alias("score"),
        F.max("best_step").cast("int").alias("best_step"))
    configs = spark.createDataFrame([(t, v) for t, v in todo], "trial_id string, hp_values map<string,double>")
    space = TU.declared_space(trials(spark, tables_dir), search_name)
    write_parquet(spark, TU.trial_documents(hist, configs, search_name, space), "trial_records")
    return per_trial.join(configs, "trial_id").select(
        F.lit(search_name).alias("search_name"), "trial_id", "hp_values", "executions", "score",
        "best_step", F.lit("trained").alias("source"))


def best_configurations(spark: SparkSession, tables_dir: str) -> dict:
    """Per task, the hyperparameters of the best completed trial over that task's searches."""
    tasks = table(spark, tables_dir, "model_runs").where(F.col("task").isin(*TASKS)).groupBy("search_name").agg(
        F.min("task").alias("task"))
    best = TU.best_trials(trials(spark, tables_dir), 1).join(tasks, "search_name", "left").groupBy("task").agg(
        F.max_by("hp_values", F.struct("score", "search_name")).alias("hp_values"), F.min("search_name").alias("search_name"))
    chosen = {row["task"]: row for row in best.collect()}
    if None in chosen:
        raise ValueError(f"no run tells which task the search {chosen[None]['search_name']!r} is for")
    return {task: model_options(dict(row["hp_values"] or {})) for task, row in chosen.items()}


def refit_best(spark: SparkSession, tables_dir: str, epochs: int = 10) -> DataFrame:
    """Retrain each task's best trial configuration from fresh weights on augmented images."""
    return train_preset(spark, tables_dir, "cnn_tuned", augment=True, epochs=epochs,
                        hp=best_configurations(spark, tables_dir))[0]


def continue_tuned(spark: SparkSession, store: str, main: DataFrame, extra: DataFrame, validation: DataFrame,
                   epochs: int = 10, seed: int = DEFAULT_SEED) -> tuple[DataFrame, dict]:
    """Train the tuned models of a store further on main plus extra images, without augmentation.

    Weights and Adam state go on where the store has them.  Returns (history, models by task).
    """
    stored = TR.stored_models(model_store.load_trained(spark, store, [_model_name("cnn_tuned", t) for t in TASKS]))
    columns = ["image_name", *TASKS, "pixels"]
    names = {f"combined:{t}": f"CNN tuned, combined data ({TASK_TITLES[t]})" for t in TASKS}
    tasks = {f"combined:{t}": t for t in TASKS}
    candidates = {key: {**stored[_model_name("cnn_tuned", t)], "label": t} for key, t in tasks.items()}
    models, history = TR.fit(spark, main.select(columns).unionByName(extra.select(columns)), candidates,
                             epochs=epochs, seed=seed + 1, augment=False, validation=validation)
    trained = {tasks[key]: model for key, model in models.items()}
    return _history(spark, history, names, tasks, _save(spark, models, names)), trained


def retrain_combined(spark: SparkSession, tables_dir: str, epochs: int = 10,
                     include_holdout: bool = False, seed: int = DEFAULT_SEED, store: str | None = None) -> DataFrame:
    """Continue both tuned models for ``epochs`` on main plus pseudo-labelled extra images.

    ``store`` is the model store of an earlier :func:`refit_best` (its ``model_store`` column);
    without it the tuned models are first refit from their best trial configurations.  By
    default only the train split of the main images is combined with the extra images, so
    validation and test stay held out; ``include_holdout=True`` adds them too, which trains
    on the held-out images.
    """
    data = training_set(spark, tables_dir, seed)
    if store is None:
        history, _ = train_preset(spark, tables_dir, "cnn_tuned", augment=True, epochs=epochs, data=data,
                                  hp=best_configurations(spark, tables_dir))
        store = history.first()["model_store"]
    extra = pseudo_labels(spark, tables_dir).join(pixels(spark, tables_dir).select("image_name", "pixels"),
                                                  "image_name")
    main = data if include_holdout else data.where(F.col("split") == "train")
    return continue_tuned(spark, store, main, extra, _split_rows(data, "val"), epochs, seed)[0]


# ------------------------------------------------------------ fixed weights

MAX_BROADCAST_WEIGHTS = 50_000_000


def model_groups(tensors: DataFrame, most: int = MAX_BROADCAST_WEIGHTS) -> list[list[str]]:
    """Names of the stored models, in groups of at most ``most`` weights (or of one model)."""
    sizes = tensors.groupBy("model_name").agg(F.sum(F.size("values")).alias("n")).orderBy("model_name").collect()
    groups, room = [[]], most
    for name, n in sizes:
        if n > room and groups[-1]:
            groups.append([])
            room = most
        groups[-1].append(name)
        room -= n
    return groups


def load_dense_models(spark: SparkSession, tensors: DataFrame) -> dict:
    """Dense models from stored tensors (``dense_0``, ``dense_1``, ``head``), size-checked.

    The weights are broadcast to every task, so their total size is checked
    first; the tensor table is a fixed model set, not data.
    """
    total = tensors.agg(F.sum(F.size("values"))).first()[0] or 0
    if total > MAX_BROADCAST_WEIGHTS:
        raise ValueError(f"{total} weights are too many to broadcast")
    by_model: dict = {}
    for r in tensors.collect():
        by_model.setdefault(r["model_name"], {})[r["tensor"]] = np.asarray(
            r["values"], dtype=np.float32).reshape([int(d) for d in r["shape"]])
    models = {}
    for name, params in by_model.items():
        hidden = sorted(k.split("/")[0] for k in params if k.endswith("/kernel") and k != "head/kernel")
        layers = [{"kind": "dense", "name": h, "units": int(params[f"{h}/kernel"].shape[1])} for h in hidden]
        layers.append({"kind": "dense", "name": "head", "units": int(params["head/kernel"].shape[1]),
                       "head": True})
        models[name] = {"spec": {"preset": "dense", "classes": layers[-1]["units"], "learning_rate": 0.0,
                                 "layers": layers}, "params": params}
    return models


def score_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every decoded image under every stored dense model.

    Models are broadcast in groups of bounded size, each with its own pass over the images.
    """
    tensors = table(spark, tables_dir, "model_tensors")
    images = pixels(spark, tables_dir).select("image_name", "pixels")
    scored = reduce(DataFrame.unionByName, [
        TR.score(spark, load_dense_models(spark, tensors.where(F.col("model_name").isin(group))), images)
        for group in model_groups(tensors)])
    return scored.select(F.col("model").alias("model_name"), "image_name", "probabilities",
                         M.predict("probabilities").alias("prediction"))
