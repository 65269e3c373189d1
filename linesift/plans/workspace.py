"""An isolated workspace for the files and database tables that a job reads and writes."""

from datetime import UTC, datetime

from linesift.sources.database import Database, get_embedded_location, open_database
from linesift.sources.folders import new_scratch_path
from linesift.sources.tables import Tables
from linesift.sources.text_files import write_lines

# Queries use a fixed timestamp for new rows so that results are comparable across runs.
RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)


class Workspace:
    """A new scratch directory with an embedded database for running a job end to end."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self.root = new_scratch_path(tables.spark, "linesift")
        self.database_location = get_embedded_location(tables.spark, self.root)
        self.database = open_database(tables.spark, self.database_location)

    def path(self, name: str) -> str:
        """Return the path to ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def database_with(self, table: str) -> Database:
        """Copy ``table`` into the workspace database and return the database."""
        self.database.append(table, self.tables.read(table))
        return self.database

    def as_text_files(self, table: str, column: str = "value") -> str:
        """Write a table column as text files (the jobs' input format) and return their path."""
        write_lines(self.tables.read(table), self.path(table), column)
        return self.path(table)
