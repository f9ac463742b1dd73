"""The study's input tables, stored as Parquet datasets in a single folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily loads each input table in `folder` on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def capacity(self) -> DataFrame:
        """Reported capacity in MW per plant and year, with one string column per energy source."""
        return self.read("plant_capacity")

    @cached_property
    def generation(self) -> DataFrame:
        """Reported generation per plant, unit, source and period."""
        return self.read("plant_generation")

    @cached_property
    def locations(self) -> DataFrame:
        """Plant reference data: name, owner, county, state and coordinates."""
        return self.read("plant_locations")

    @cached_property
    def state_sheet(self) -> DataFrame:
        """The state sheet of the code workbook, as raw string cells."""
        return self.read("state_sheet")

    @cached_property
    def county_sheet(self) -> DataFrame:
        """The county sheet of the code workbook, as raw string cells."""
        return self.read("county_sheet")

    @cached_property
    def scores(self) -> DataFrame:
        """Prospectivity scores per county and shale play."""
        return self.read("shale_scores")

    @cached_property
    def adjacency(self) -> DataFrame:
        """Pairs of counties that share a border."""
        return self.read("county_adjacency")

    @cached_property
    def capacity_files(self) -> DataFrame:
        """Delivered capacity corrections, one whole CSV file per row."""
        return self.read("capacity_files")

    @property
    def filings(self) -> dict[str, DataFrame]:
        """Capacity and generation filings, keyed by the names used in reports."""
        return {"capacity": self.capacity, "generation": self.generation}
