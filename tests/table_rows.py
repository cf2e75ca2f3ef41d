"""Tables as plain rows, for comparing results in any order."""

import os


def rows(df, *cols):
    """Collect a DataFrame as a sorted list of tuples (for order-free comparison)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


def pandas_table(base: str, name: str):
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pandas()
