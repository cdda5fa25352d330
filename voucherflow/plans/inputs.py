"""Input readers shared by jobs and reports."""

from pyspark.sql import DataFrame

from voucherflow.operators.ledger import join_issuers
from voucherflow.operators.parts import PART_COLUMNS, as_single_parts
from voucherflow.sources.tables import Tables


def load_ledger_with_issuers(tables: Tables) -> DataFrame:
    """Return the vouchers of known issuers, with the issuer's ruc and channel."""
    return join_issuers(tables["vouchers"], tables["issuers"])


def read_pruned_amounts(tables: Tables, vouchers: DataFrame) -> DataFrame:
    """Read the amounts for these vouchers, pruning older id ranges. May include other rows."""
    if "amounts" not in tables.layouts:
        return tables["amounts"]
    return tables.near("amounts", vouchers.selectExpr("id AS comprobante_id"))


def read_stored_files(tables: Tables, paths: DataFrame | None = None) -> DataFrame:
    """Read the file store as parts: single-part files and the summaries written by jobs.

    The store contains the full history. If ``paths`` is given, only the partitions containing them
    are read, so the result has the requested files and may include others.
    """

    def read_table(name: str) -> DataFrame:
        return tables[name] if paths is None else tables.look_up(name, paths)

    parts = read_table("artifact_parts") if "artifact_parts" in tables else None
    if "artifacts" not in tables and parts is not None:
        return parts
    files = as_single_parts(read_table("artifacts")).select(*PART_COLUMNS)
    return files if parts is None else files.unionByName(parts)


def read_submission_files(tables: Tables, due_calls: DataFrame) -> DataFrame:
    """Read the stored files referenced by the calls' ``subject``. May include other files."""
    return read_stored_files(tables, due_calls.selectExpr("subject AS path"))
