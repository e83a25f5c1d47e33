"""Load data quality profiles from TOML, so adding an account requires no code. See ``examples`` for sample profiles."""

import os
import tomllib
from pathlib import Path
from typing import Any

from mediatally.facts import FactSpec, Measures
from mediatally.layouts import Field
from mediatally.operators.variation import ScoringConfig
from mediatally.plans.qa import QaProfile
from mediatally.sources.facts import (
    CsvFacts,
    DelimitedFacts,
    FactSource,
    MixedFacts,
    TableFacts,
    WorkbookFacts,
)
from mediatally.sources.warehouse import Warehouse

_SOURCE_TYPES = {
    "table": TableFacts,
    "csv": CsvFacts,
    "delimited": DelimitedFacts,
    "workbooks": WorkbookFacts,
    "mixed": MixedFacts,
}


def load_profile(path: str | Path) -> QaProfile:
    """Load a TOML profile whose keys are ``QaProfile`` fields. Missing required keys or unknown keys raise ``ValueError``."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        facts_config = config.pop("facts")
        return QaProfile(
            source=_create_source(**config.pop("source")),
            facts=FactSpec(
                measures=Measures(**facts_config.pop("measures")), **facts_config
            ),
            scoring=ScoringConfig(**config.pop("scoring", {})),
            **config,
        )
    except KeyError as exc:
        raise ValueError(f"the profile {path} lacks the section {exc}") from exc
    except TypeError as exc:
        raise ValueError(f"the profile {path} is not valid: {exc}") from exc


def _create_source(kind: str, **config: Any) -> FactSource:
    if kind not in _SOURCE_TYPES:
        raise ValueError(
            f"the kind of source must be one of {list(_SOURCE_TYPES)}, not {kind!r}"
        )
    for layout_key in config.keys() & {"layout", "csv_layout", "workbook_layout"}:
        config[layout_key] = [Field(**field) for field in config[layout_key]]
    if "warehouse" in config:
        # Expand environment variables such as $WAREHOUSE_PASSWORD so that secrets stay out of the file.
        options = {
            key: os.path.expandvars(str(value))
            for key, value in config["warehouse"].items()
        }
        config["warehouse"] = Warehouse(options.pop("url"), options)
    return _SOURCE_TYPES[kind](**config)
