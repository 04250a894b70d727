"""Analyst overrides for how exports are parsed."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column

from fleetmill.functions.dates import DateFormatRule
from fleetmill.functions.equipment import equipment_key
from fleetmill.operators.roles import ROLE_PATTERNS, RolePatterns


@dataclass(frozen=True)
class Corrections:
    """Optional parsing overrides, applied uniformly to tables, uploaded sheets, workbooks and CSV files.

    ``roles`` maps an export kind and role to a normalized column name, which is used for that role in every file
    that has the column; None leaves the role unmapped. ``key`` normalizes a truck code into its equipment key, and
    ``date_forms`` lists date formats to accept in addition to the defaults.
    """

    roles: Mapping[str, Mapping[str, str | None]] = field(default_factory=dict)
    key: Callable[[Column], Column] = equipment_key
    date_forms: Sequence[DateFormatRule] = ()

    def __post_init__(self) -> None:
        for kind, overrides in self.roles.items():
            for role, name in overrides.items():
                if role not in ROLE_PATTERNS.get(kind, ()):
                    raise ValueError(f"An export of kind {kind!r} has no role {role!r}")
                if name is not None and not re.fullmatch("[a-z0-9_]+", name):
                    raise ValueError(
                        f"{name!r} is not a normalized column name, such as 'fecha_creacion'"
                    )

    @property
    def role_patterns(self) -> RolePatterns:
        """The default role patterns, with each override prepended so that it takes precedence."""
        patterns = {kind: dict(defaults) for kind, defaults in ROLE_PATTERNS.items()}
        for kind, overrides in self.roles.items():
            for role, name in overrides.items():
                patterns[kind][role] = (
                    () if name is None else (f"^{name}$", *patterns[kind][role])
                )
        return patterns


NO_CORRECTIONS = Corrections()
