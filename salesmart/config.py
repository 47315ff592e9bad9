"""TOML configuration for the CLI: sources, lake locations and the database connection."""

import os
import tomllib
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any

from salesmart.datasets import DATASETS, Dataset
from salesmart.plans.ingest import CsvSource
from salesmart.plans.job import JobConfig
from salesmart.sources.database import Database

_DATASETS = {dataset.name: dataset for dataset in DATASETS}


class ConfigError(ValueError):
    """Raised when a required setting is missing or the configuration uses an unknown name."""


@dataclass(frozen=True)
class Config:
    """The parsed file. ``warehouse.example.toml`` shows every setting."""

    settings: dict[str, Any] = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "Config":
        return cls(tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def job(self, run_date: date) -> JobConfig:
        return JobConfig(
            sources=[
                _parse_source(*entry)
                for entry in self.settings.get("sources", {}).items()
            ],
            run_date=run_date,
            bronze_uri=self.location("bronze"),
            silver_uri=self.location("silver"),
            gold_uri=self.location("gold"),
            **self._section("load", "append_fact", "allowed_loss", "retries"),
        )

    def location(self, name: str) -> str:
        return self._required("lake", name)

    def spark_settings(self) -> dict[str, str]:
        return self.settings.get("spark", {})

    def database(self) -> Database:
        """Build the database connection settings.

        The password is read from an environment variable to keep it out of the config file.
        """
        self._required("database", "url")
        allowed_keys = (
            "url",
            "properties",
            "password_variable",
            "connections",
            "batch_size",
        )
        options = self._section("database", *allowed_keys)
        properties = dict(options.pop("properties", {}))
        if env_var := options.pop("password_variable", None):
            if env_var not in os.environ:
                raise ConfigError(f"The environment variable {env_var} is not set")
            properties["password"] = os.environ[env_var]
        return Database(properties=properties, **options)

    def _section(self, section: str, *allowed_keys: str) -> dict[str, Any]:
        """Return a section's settings, rejecting unknown keys so typos are not silently ignored."""
        options = dict(self.settings.get(section, {}))
        if unknown_keys := sorted(options.keys() - allowed_keys):
            raise ConfigError(
                f"Unknown settings in [{section}]: {', '.join(unknown_keys)}"
            )
        return options

    def _required(self, section: str, name: str) -> str:
        if name not in self.settings.get(section, {}):
            raise ConfigError(f"The setting {section}.{name} is missing")
        return self.settings[section][name]


def _parse_source(name: str, entry: str | dict[str, Any]) -> CsvSource:
    """Parse a source entry. Undeclared datasets must set ``bronze_only`` so typos are caught."""
    options = {"uri": entry} if isinstance(entry, str) else dict(entry)
    if not options.pop("bronze_only", False) and name not in _DATASETS:
        choices = ", ".join(_DATASETS)
        raise ConfigError(
            f"Unknown dataset {name}; say bronze_only or choose from {choices}"
        )
    return CsvSource(_DATASETS.get(name, Dataset(name, ())), **options)
