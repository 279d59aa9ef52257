"""Run context and data lake directory layout."""

import re
from dataclasses import dataclass
from datetime import datetime

from feedwharf.errors import ConfigurationError


@dataclass(frozen=True)
class Run:
    """A single job execution. Jobs use ``clock`` instead of the system time, so runs are reproducible."""

    run_id: str
    clock: datetime

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.run_id):
            raise ConfigurationError(
                f"A run id names files; use letters, digits, '-' and '_', not {self.run_id!r}"
            )

    @property
    def today(self) -> str:
        return f"{self.clock:%Y%m%d}"

    @property
    def time_of_day(self) -> str:
        return f"{self.clock:%H%M%S}"

    @property
    def audit_timestamp(self) -> str:
        return self.today + self.time_of_day


@dataclass(frozen=True)
class Lake:
    """Job output directories under a common root.

    In test mode, output is written to sibling directories with a ``_tmp`` suffix.
    """

    root: str
    test_mode: bool = False

    @property
    def table_area(self) -> str:
        return self._area("tables")

    @property
    def tables(self) -> str:
        return self.folder("tables")

    @property
    def manifests(self) -> str:
        return self.folder("manifests")

    @property
    def staging_root(self) -> str:
        """The base path for staging keys, which all start with ``staging/``."""
        return self.folder("staging") if self.test_mode else self.root.rstrip("/")

    @property
    def state(self) -> str:
        """The state store path. Test mode also reads the live state."""
        return f"{self.root.rstrip('/')}/state"

    @property
    def exclusions(self) -> str:
        """The exclusion list path. Test mode also reads the live lists."""
        return f"{self.root.rstrip('/')}/exclusions"

    def report(self, name: str) -> str:
        return f"{self.folder('reports')}/{name}"

    def stream(self, name: str) -> str:
        return f"{self.folder('streams')}/{name}"

    def folder(self, area: str) -> str:
        return f"{self.root.rstrip('/')}/{self._area(area)}"

    def _area(self, name: str) -> str:
        return f"{name}_tmp" if self.test_mode else name
