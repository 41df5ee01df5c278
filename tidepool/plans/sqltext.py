"""DuckDB SQL fragments that mirror the Spark column expressions, for the oracle SQL constants."""

# UTF-8 byte patterns over upper-case hex pairs, from the Unicode well-formed byte sequence table.
_VALID = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
# Truncated well-formed prefixes, longest first: each is one maximal subpart, one U+FFFD.
_PREFIX = (
    "F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]"
    "|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
)


def utf8_text(expr: str) -> str:
    """Decode a BLOB like Spark's make_valid_utf8: valid text as is, else every maximal invalid
    subpart replaced by U+FFFD."""
    return (
        f"coalesce(try(decode({expr})), array_to_string(list_transform("
        f"regexp_extract_all(hex({expr}), '{_VALID}|{_PREFIX}|[0-9A-F]{{2}}'), "
        f"lambda u: CASE WHEN regexp_full_match(u, '{_VALID}') THEN decode(unhex(u)) "
        f"ELSE '�' END), ''))"
    )


def words(expr: str) -> str:
    """Token list of a text: '' gives [''], only spaces give [], else rtrim then split at ' '."""
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, ' '), ' ') END"
    )


def batch_ms(ts: str, interval_ms: int) -> str:
    return f"(floor(epoch_ms({ts}) / {interval_ms})::BIGINT + 1) * {interval_ms}"


def utc_clock(ms: str) -> str:
    return f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%d %H:%M:%S')"


# Decoded, batched topic messages.
MESSAGES = (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", timestamp_type, "
    f"{utf8_text('key')} AS key, {utf8_text('value')} AS value, "
    f"{batch_ms('\"timestamp\"', 10000)} AS batch_ms FROM topic_records"
)
# Per-batch word counts over MESSAGES.
COUNTS = (
    f"SELECT batch_ms, word, count(*) AS cnt FROM (SELECT batch_ms, unnest({words('value')}) AS word "
    "FROM messages) GROUP BY batch_ms, word"
)
FAILED = "SELECT DISTINCT batch_ms FROM counts WHERE word = 'error' AND cnt >= 3"
