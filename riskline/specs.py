"""Task and field specs.

A task spec names the target, its positive rule and the feature roles; a field spec
describes one raw input field (limits, default, unit, category labels and codes).
Both come from small, fixed-size spec tables, so they are brought to the driver once
and used to build column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from .sources.tables import RAW_SCHEMAS, read_table


@dataclass(frozen=True)
class FieldSpec:
    task: str
    position: int
    name: str
    label: str
    kind: str
    dtype: str
    min_value: float | None
    max_value: float | None
    default_value: str | None
    step: float | None
    unit: str
    categories: tuple[tuple[str, str], ...] = ()  # (label, code)

    @property
    def numeric_codes(self) -> bool:
        return self.kind == "categorical" and self.dtype in ("int", "float")


@dataclass(frozen=True)
class TaskSpec:
    key: str
    display_name: str
    target_column: str
    target_rule: str
    positive_label: str
    negative_label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    derived: tuple[str, ...]
    zero_as_missing: tuple[str, ...]
    fields: tuple[FieldSpec, ...] = field(default=())

    @property
    def raw_fields(self) -> list[str]:
        return [f.name for f in sorted(self.fields, key=lambda f: f.position)]

    @property
    def features(self) -> list[str]:
        """Model feature order: numeric, derived, then categorical."""
        return list(self.numeric) + list(self.derived) + list(self.categorical)

    @property
    def raw_columns(self) -> list[str]:
        """Feature columns of the raw table, in table order (no key, no target)."""
        return [f.name for f in RAW_SCHEMAS[self.key].fields if f.name not in ("record_id", self.target_column)]

    def field(self, name: str) -> FieldSpec | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None


def load_specs(spark: SparkSession, root: str) -> dict[str, TaskSpec]:
    """Read task_specs and field_specs (small, fixed-size tables) into TaskSpec objects."""
    fields: dict[str, list[FieldSpec]] = {}
    seen = set()
    for r in read_table(spark, root, "field_specs").collect():
        k = (r.disease_key, r.name)
        if k in seen:
            continue
        seen.add(k)
        cats = tuple((c.label, c.code) for c in (r.categories or []))
        fields.setdefault(r.disease_key, []).append(
            FieldSpec(r.disease_key, r.position, r.name, r.label, r.kind, r.dtype, r.min_value, r.max_value,
                      r.default_value, r.step, r.unit or "", cats)
        )
    out = {}
    for r in read_table(spark, root, "task_specs").collect():
        out[r.disease_key] = TaskSpec(
            r.disease_key, r.display_name, r.target_column, r.target_rule, r.positive_label, r.negative_label,
            tuple(r.numeric_features), tuple(r.categorical_features), tuple(r.derived_features),
            tuple(r.zero_as_missing), tuple(sorted(fields.get(r.disease_key, []), key=lambda f: f.position)),
        )
    return out
