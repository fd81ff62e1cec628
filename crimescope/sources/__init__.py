"""Loaders for the raw tables and the typed Parquet sink.

Each raw table comes either as the files the data owners publish (quoted CSV,
semicolon CSV, line-per-feature GeoJSON) or as a landed Parquet table with
the same columns, all text.  Both give the same typed DataFrame.
"""

from crimescope.sources.tables import table_path, INCIDENTS, BLOCKS, INCOMES, STATIONS
from crimescope.sources.incidents import (
    RAW_INCIDENT_COLUMNS,
    read_raw_incidents,
    read_incident_csv,
    type_incidents,
    load_incidents,
    layout_report,
    check_layouts,
    header_name,
)
from crimescope.sources.income import read_raw_income, read_income_csv, type_income, load_income
from crimescope.sources.stations import (
    read_raw_stations,
    read_station_csv,
    type_stations,
    load_stations,
)
from crimescope.sources.blocks import (
    read_block_lines,
    feature_lines,
    type_blocks,
    load_blocks,
)
from crimescope.sources.inferred import infer_text_types, read_csv_inferred

__all__ = [
    "table_path",
    "INCIDENTS",
    "BLOCKS",
    "INCOMES",
    "STATIONS",
    "RAW_INCIDENT_COLUMNS",
    "read_raw_incidents",
    "read_incident_csv",
    "type_incidents",
    "load_incidents",
    "layout_report",
    "check_layouts",
    "header_name",
    "read_raw_income",
    "read_income_csv",
    "type_income",
    "load_income",
    "read_raw_stations",
    "read_station_csv",
    "type_stations",
    "load_stations",
    "read_block_lines",
    "feature_lines",
    "type_blocks",
    "load_blocks",
    "infer_text_types",
    "read_csv_inferred",
]
