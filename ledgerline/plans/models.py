"""User table functions ("models") and their materialization.

A model takes named tables and parameters and returns one table, named after
the model, that later models can read.  It is either a Python function of
DataFrames or a SQL text whose ``{name}`` placeholders are bound to tables
(``spark.sql`` named DataFrame arguments) and parameters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.loads import LoadStore


@dataclass
class Model:
    """``inputs`` maps argument names to table names; ``params`` are passed as keyword values."""

    name: str
    body: Callable[..., DataFrame] | str
    inputs: dict[str, str]
    params: dict = field(default_factory=dict)


def apply_model(spark: SparkSession, model: Model, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate ``model`` over ``tables`` (lazy: nothing is written)."""
    args = {arg: tables[name] for arg, name in model.inputs.items()}
    if isinstance(model.body, str):
        return spark.sql(model.body, **args, **model.params)
    return model.body(**args, **model.params)


def run_models(store: LoadStore, models: list[Model], load_id: str | None = None) -> dict[str, DataFrame]:
    """Apply models in order, materializing each under one new load, then publish them together.

    A model may name any current published table or an earlier model of the
    run.  Each result is written once and read back, so later models read
    exactly what was stored.  If a model fails, nothing of the run is
    published.
    """
    tables = store.tables()
    load = store.begin(load_id)
    try:
        for model in models:
            store.write(load, model.name, apply_model(store.spark, model, tables))
            tables[model.name] = store.read_load(model.name, load.load_id)
    except Exception:
        store.reject(load, "failed")
        raise
    store.publish(load)
    return {m.name: store.read(m.name) for m in models}


def materialize_replace(store: LoadStore, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as table ``name``, replacing its earlier contents whole, and read it back."""
    load = store.begin()
    store.write(load, name, df)
    store.publish(load)
    return store.read(name)
