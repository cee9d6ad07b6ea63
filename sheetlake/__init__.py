"""sheetlake: land spreadsheet workbooks as Parquet tables with Spark, and audit them.

The package turns stored workbook sheets into landed tables (one Parquet folder per sheet,
every value as text plus three lineage columns) and offers the reports a data team needs
around that landing: manifest checks, landing state, header and schema audits, asset
analytics over the current workbooks, and streaming variants of the landing run.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
