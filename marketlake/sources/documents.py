"""Reading the stored price documents (one JSON object per raw row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_MAP = "map<string,string>"

# A number that is a key's value, and all that comes before it since the last such number: strings whole, so that
# nothing inside them is taken for a number.
_NUMBER_VALUE = (
    r"\G((?:[^\":]++|\"(?:[^\"\\]++|\\.)*+\"|:(?!\s*+-?[0-9]))*+:\s*+)"
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])"
)


def document_map(data: Column) -> Column:
    """Parse a JSON object into a map from key to text.

    String values are kept exactly, numbers become their text as written (they are
    quoted before the JSON reader, which would write 1.50 as 1.5, sees them), JSON
    null a null value; null input, invalid JSON, an object followed by anything
    else, or JSON that is not an object gives a null map, and ``{}`` an empty map."""
    quoted = F.when(data.rlike(r":\s*-?[0-9]"), F.regexp_replace(data, _NUMBER_VALUE, '$1"$2"')).otherwise(data)
    whole = F.when(data.rlike(r"\}\s*$"), quoted)
    return F.from_json(whole, DOCUMENT_MAP, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})


def scan_documents(raw: DataFrame, data_col: str = "data") -> DataFrame:
    """One ``data_map`` per stored row, repeated rows kept; other columns carried along."""
    others = [c for c in raw.columns if c != data_col]
    return raw.select(document_map(F.col(data_col)).alias("data_map"), *others)
