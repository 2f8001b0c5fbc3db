"""SQL fragments shared by the DuckDB statements of the queries."""


# Lenient epoch cast of a text expression, as DuckDB SQL.
def lenient_long_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]*(\\.[0-9]*)?\\s*') AND regexp_matches({text}, '[0-9.]') "
        f"THEN TRY_CAST(regexp_extract({text}, '^\\s*([+-]?)([0-9]*)', 1) || '0' || "
        f"regexp_extract({text}, '^\\s*([+-]?)([0-9]*)', 2) AS BIGINT) END"
    )
