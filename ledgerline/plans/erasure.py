"""Erasing accounts from every load that is kept, whatever became of it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.loads import LoadStore

ACCOUNT = "account_id"
#: Columns that tell who an account is.
PERSONAL = (ACCOUNT, "account_name")


@dataclass
class Erasure:
    """What happened to one load: its id before and after, and how many rows of each table named an erased account."""

    was: str
    load_id: str
    erased: dict[str, int]


@dataclass
class ErasureReport:
    """``leftovers`` are folders that still hold erased accounts, written by earlier runs: delete them."""

    loads: list[Erasure] = field(default_factory=list)
    leftovers: list[str] = field(default_factory=list)


def _without(df: DataFrame, accounts: DataFrame, remove: bool) -> DataFrame:
    """``df`` without the rows of ``accounts``, or with these rows but not whose they are."""
    if remove:
        return df.join(accounts, ACCOUNT, "left_anti").select(*df.columns)
    marked = df.join(accounts.select(F.col(ACCOUNT).alias("_erased")), F.col(ACCOUNT) == F.col("_erased"), "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in df.columns])


def erase_accounts(store: LoadStore, accounts: DataFrame, account_table: str = "account",
                   on_step: Callable[[str], None] | None = None) -> ErasureReport:
    """Erase the accounts whose ``account_id`` is in ``accounts`` from every load of the store.

    ``account_table`` loses their rows.  Other tables with an account id keep theirs, with all
    amounts, but no longer say whose they are.  Loads are never altered in place: those that name an erased
    account are written anew, then all of them are exchanged in one step, so readers see
    no load half erased, and a run that stops earlier changes nothing.  The new loads are
    current, superseded or rejected as the old ones were.

    Loads are first searched by their account ids alone, so those that name no erased account are not rewritten.
    """
    accounts = accounts.where(F.col(ACCOUNT).isNotNull()).select(ACCOUNT).distinct()
    report, versions = ErasureReport(), {}
    for load_id in store.load_ids():
        if "replaced" in store.outcomes(load_id):
            report.leftovers += [store.table_dir(t, load_id) for t in store.staged_tables(load_id)]
            continue
        tables = {t: store.read_load(t, load_id) for t in store.staged_tables(load_id)}
        named = {t: df.join(accounts, ACCOUNT, "left_semi").count() for t, df in tables.items() if ACCOUNT in df.columns}
        if any(named.values()):
            versions[load_id] = store.stage({t: _without(df, accounts, t == account_table) if named.get(t) else df
                                             for t, df in tables.items()})
            if on_step:
                on_step(f"rewritten:{load_id}")
        report.loads.append(Erasure(load_id, versions[load_id].load_id if load_id in versions else load_id, named))
    if versions:
        report.leftovers += store.replace(versions)
    return report
