"""Rule-driven cleaning of one entity.

An :class:`EntitySpec` names the raw columns (declared order and type), the
silver columns, the key and the cleaning rules. :func:`clean_by_rules` applies
the rules in a fixed order:

1. conform the input to the raw types (bronze values arrive as text),
2. keep one survivor per key (newest landing file first),
3. drop survivors with a NULL in a required column,
4. fill NULL text with ``'unknown'``,
5. fill NULL money with ``0.0``,
6. trim U+0020 spaces,
7. upper-case,
8. parse event times,
9. project the fixed silver schema.

Fill happens before trim and upper, so a NULL country ends as ``'UNKNOWN'``
and a blank one as ``''``. Steps 3-9 are one projection over one filter, so
the whole rule set stays inside a single whole-stage-codegen span after the
survivor shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.columns import event_time, trim_spaces
from adlake.operators.dedup import latest_per_key

RULE_NAMES = ("drop_nulls", "fill_unknown", "fill_zero", "trim", "upper", "event_time")


@dataclass(frozen=True)
class EntitySpec:
    """Everything needed to clean one entity and merge it by key."""

    name: str
    raw_columns: tuple[tuple[str, str], ...]
    silver_columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...] = ("id",)
    drop_nulls: tuple[str, ...] = ()
    fill_unknown: tuple[str, ...] = ()
    fill_zero: tuple[str, ...] = ()
    trim: tuple[str, ...] = ()
    upper: tuple[str, ...] = ()
    event_time: tuple[str, ...] = ()
    landing_col: str = "landing_file"
    extra: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        raw = {c for c, _ in self.raw_columns}
        for rule in RULE_NAMES:
            unknown = [c for c in getattr(self, rule) if c not in raw]
            if unknown:
                raise ValueError(f"{self.name}: rule {rule} names unknown columns {unknown}")
        missing = [c for c, _ in self.silver_columns if c not in raw]
        if missing:
            raise ValueError(f"{self.name}: silver columns {missing} are not raw columns")
        if self.extra:
            raise ValueError(f"{self.name}: unknown rules {sorted(self.extra)}")

    @property
    def raw_names(self) -> list[str]:
        return [c for c, _ in self.raw_columns]

    @property
    def silver_names(self) -> list[str]:
        return [c for c, _ in self.silver_columns]

    @property
    def silver_ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.silver_columns)

    @property
    def tiebreak(self) -> list[str]:
        return [c for c in self.raw_names if c not in self.keys]


def _convert(c: Column, type_name: str, on_error: str) -> Column:
    if on_error == "null":
        return c.try_cast(type_name)
    if on_error == "raise":
        return c.cast(type_name)
    raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")


def conform_raw(df: DataFrame, spec: EntitySpec, on_error: str = "raise") -> DataFrame:
    """Select the raw columns in declared order with their raw types.

    Columns absent from the input (a field not landed yet) read NULL. Text
    from bronze is converted; with ``on_error='raise'`` a bad number fails the
    job, with ``'null'`` it becomes NULL.
    """
    present = set(df.columns)
    cols = []
    for name, type_name in spec.raw_columns:
        if name in present:
            src = F.col(name)
            dtype = dict(df.dtypes)[name]
            cols.append((src if dtype == type_name else _convert(src, type_name, on_error)).alias(name))
        else:
            cols.append(F.lit(None).cast(type_name).alias(name))
    cols.append(F.col(spec.landing_col))
    return df.select(*cols)


def _silver_values(spec: EntitySpec) -> list[Column]:
    """Steps 4-9 of the module doc, one expression a silver column."""
    out = []
    for name, type_name in spec.silver_columns:
        c = F.col(name)
        if name in spec.fill_unknown:
            c = F.coalesce(c, F.lit("unknown"))
        if name in spec.fill_zero:
            c = F.coalesce(c.cast("double"), F.lit(0.0))
        if name in spec.trim:
            c = trim_spaces(c)
        if name in spec.upper:
            c = F.upper(c)
        if name in spec.event_time:
            c = event_time(c)
        else:
            c = c.cast(type_name)
        out.append(c.alias(name))
    return out


def apply_rules(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Steps 3-9 of the module doc on already-deduplicated rows."""
    if spec.drop_nulls:
        df = df.na.drop("any", subset=list(spec.drop_nulls))
    return df.select(*_silver_values(spec))


def clean_by_rules(df: DataFrame, spec: EntitySpec, on_error: str = "raise") -> DataFrame:
    """Raw or bronze rows of one entity -> typed silver rows."""
    conformed = conform_raw(df, spec, on_error)
    survivors = latest_per_key(conformed, spec.keys, spec.tiebreak, spec.landing_col)
    return apply_rules(survivors, spec)


ORIGIN_DDL = "origin string, dropped boolean"


def clean_with_origin(df: DataFrame, spec: EntitySpec, on_error: str = "raise") -> DataFrame:
    """Like ``clean_by_rules``, with the landing file of each row as ``origin``.

    Survivors without a required value stay, marked as ``dropped``: a record of an older file that
    arrives later must lose to them too.
    """
    survivors = latest_per_key(conform_raw(df, spec, on_error), spec.keys, spec.tiebreak, spec.landing_col)
    missing = F.lit(False)
    for name in spec.drop_nulls:
        missing = missing | F.col(name).isNull()
    return survivors.select(*_silver_values(spec), F.col(spec.landing_col).alias("origin"), missing.alias("dropped"))


def newest_origin(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of rows cleaned with their origin, the one of the latest landing file per key; NULL keys are one key."""
    return latest_per_key(target.unionByName(source), keys, tiebreak=[], landing_col="origin")
