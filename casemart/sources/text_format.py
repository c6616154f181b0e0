"""The text format in which notifications are published."""

ENCODING = "ISO-8859-1"
SEPARATOR = ";"
QUOTE = '"'
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Missing-value markers written by spreadsheets and DataFrame libraries. They are matched
# exactly, after unquoting and before trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_token_sql(field_sql: str) -> str:
    """Build a SQL expression that replaces null tokens with NULL and leaves other values unchanged."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({field_sql} IN ({tokens}), NULL, {field_sql})"
