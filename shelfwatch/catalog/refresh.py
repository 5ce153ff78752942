"""Refresh the catalogue and the name dimensions from a batch of Silver cards."""

from pyspark.sql import DataFrame

from shelfwatch.catalog.books import open_catalogue, upsert_catalogue
from shelfwatch.catalog.names import NameDimensions


def refresh_catalog(
    silver: DataFrame, root: str, master: DataFrame | None = None
) -> dict[str, str]:
    """Upsert Silver cards into the book catalogue and the name dimensions under `root`.

    `master` is a manually maintained catalogue used as the initial seed. Return each table's current path.
    """
    catalogue = open_catalogue(silver.sparkSession, f"{root}/books", master)
    return {"books": upsert_catalogue(catalogue, silver)} | NameDimensions(
        silver.sparkSession, root
    ).merge(silver)
