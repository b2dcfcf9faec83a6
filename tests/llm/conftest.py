import tempfile

import pytest


@pytest.fixture()
def tables(spark):
    """Write rows as the ``documents`` (or another) table of a new folder and return the folder."""
    def write(rows, schema="doc_id long, text string, lang string, source string, n_chars long",
              name="documents"):
        folder = tempfile.mkdtemp(prefix="oficina-tables-")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write


#: Rows that every operator must bear: NULLs in any column, empty and blank texts, repeated texts.
ODD_ROWS = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n", None, "b", 3),
            (4, "one", "en", None, 3), (5, "one", "en", "a", 3), (6, "one two", "en", "a", 7)]


@pytest.fixture()
def odd_rows():
    return list(ODD_ROWS)
