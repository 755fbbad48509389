"""Default seed data for the dimension tables of a new installation."""

from pyspark.sql import DataFrame

from gallerypulse.operators.frames import create_literal_df
from gallerypulse.schema import (
    DEPARTMENTS,
    EXHIBITION_INTAKE,
    FLOORS,
    RATING_KINDS,
    REQUEST_KINDS,
    Table,
)
from gallerypulse.sources.tables import TableSource

# The museum's floors, departments and buttons, and the exhibitions at its six kiosk sites.
# Values in each row follow the column order of the table's schema.
_SEED_ROWS = {
    FLOORS: [(1, "Vault"), (2, "1"), (3, "2"), (4, "3")],
    DEPARTMENTS: [
        (1, "Zoology"),
        (2, "Entomology"),
        (3, "Geology"),
        (4, "Paleontology"),
        (5, "Ecology"),
    ],
    REQUEST_KINDS: [(1, 1, "Emergency"), (2, 0, "Assistance")],
    RATING_KINDS: [
        (1, 0, "Terrible"),
        (2, 1, "Bad"),
        (3, 2, "Neutral"),
        (4, 3, "Good"),
        (5, 4, "Amazing"),
    ],
    EXHIBITION_INTAKE: [
        (1, 0, "Measureless to Man", "1", "Geology", "2021-08-23", None, "EXH_00"),
        (2, 1, "Adaptation", "Vault", "Entomology", "2019-07-01", None, "EXH_01"),
        (3, 2, "The Crenshaw Collection", "2", "Zoology", "2021-03-03", None, "EXH_02"),
        (4, 3, "Cetacean Sensations", "1", "Zoology", "2019-07-01", None, "EXH_03"),
        (5, 4, "Our Polluted World", "3", "Ecology", "2021-05-12", None, "EXH_04"),
        (6, 5, "Thunder Lizards", "1", "Paleontology", "2023-02-01", None, "EXH_05"),
    ],
}


class SeedTables(TableSource):
    """Seed dimensions, with exhibitions provided as intake rows. All other tables are empty."""

    def read(self, table: Table) -> DataFrame:
        rows = [
            dict(zip(table.columns, row, strict=True))
            for row in _SEED_ROWS.get(table, [])
        ]
        return create_literal_df(self.spark, rows, table.ddl)
