"""Index of the DuckDB cross-check SQL kept beside the plans."""

from __future__ import annotations

from padron.plans.oracle_sql import ORACLES


def all_oracles() -> dict[str, str]:
    """Job name -> DuckDB SQL over the raw tables registered as views under their names."""
    return dict(ORACLES)
