"""Names of the landed raw tables inside a data folder.

A data folder holds one Parquet table per raw source, named as below.  Jobs
take the folder as an argument and find each table by name.
"""

INCIDENTS = "incident_reports"
BLOCKS = "census_block_features"
INCOMES = "zip_incomes"
STATIONS = "police_stations"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
