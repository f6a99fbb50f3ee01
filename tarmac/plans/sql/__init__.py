"""Reference SQL, one file per job, stating what the job returns over the raw tables.

Each file is one DuckDB-dialect query over views named like the raw tables (``raw_flight``,
``raw_booking``, ``raw_customer``, ``raw_airport``, ``raw_country``, ``country_html``).
``{flight}``, ``{fact}`` and ``{mart}`` stand for the rows of ``clean_flights``, ``booking_with_flight``
and ``booking_mart``.
The tests run these on small data and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASES = {"mart": "booking_mart", "fact": "booking_with_flight", "flight": "clean_flights"}


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    for alias, base in _BASES.items():
        if f"{{{alias}}}" in text:
            text = text.replace(f"{{{alias}}}", f"(\n{load(base)}) AS {alias}")
    return text
