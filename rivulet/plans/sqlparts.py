"""SQL fragments shared by the reference statements of the plans."""


def duckdb_utf8(col: str) -> str:
    """DuckDB expression decoding a BLOB as UTF-8, each never-valid byte (C0, C1, F5 to FF) becoming U+FFFD.

    DuckDB's ``decode`` rejects invalid UTF-8; the blob's escaped text form has
    those bytes as ``\\xHH``, which are swapped for the escape of U+FFFD before
    the text is read back as a blob and decoded.
    """
    return (
        f"coalesce(try(decode({col})), try(decode(CAST(regexp_replace(CAST({col} AS VARCHAR), "
        f"'\\\\x(C0|C1|F[5-9A-F])', '\\\\xEF\\\\xBF\\\\xBD', 'g') AS BLOB))), CAST({col} AS VARCHAR))"
    )
