"""Sequential surrogate keys for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from hazeworks.operators.ordering import NumberedRows, assign_row_numbers
from hazeworks.schemas import Table
from hazeworks.sources.warehouse import Transaction


def assign_surrogate_keys(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    order_by: Sequence[Column | str],
    condition: Column | bool = True,
) -> NumberedRows:
    """Assign the table's next ids to the rows matching `condition`, in `order_by` order.

    The last assigned id is committed with the rows, so the table is scanned for it at most once.
    """
    last_id_key = f"{table.name}.last_id"
    last_id = txn.notes.get(last_id_key, None if txn.folders(table.name) else 0)
    if last_id is None:
        last_id = txn.read(table).agg(greatest(F.max("id"), lit(0))).first()[0]
    with_ids = assign_row_numbers(df, order_by, "id", last_id, condition)
    txn.notes[last_id_key] = last_id + with_ids.total
    return with_ids
