"""Strict parsing of individual CSV lines and cells, for files that need line-level error reporting."""

# A cell is either quoted, with inner quotes doubled, or contains no quotes or commas. The quantifiers are
# possessive so that long lines cannot overflow the regex engine's stack.
_CELL_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LOCAL_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_TIMEZONE_PATTERN = "Z| UTC|[+-][0-9]{2}:?[0-9]{2}"

# String values that are treated as null.
_NULL_LITERALS = "'', 'null', 'NaN'"


def split_cells(line: str) -> str:
    """Split a line into cells, preserving quotes. Return null if the quoting is malformed."""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z'
            THEN regexp_extract_all(concat({line}, ','), r'({_CELL_PATTERN}),', 1) END"""


def unquote(cell: str) -> str:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes."""
    inner = f"substring({cell}, 2, length({cell}) - 2)"
    return f"""if(startswith({cell}, '"'), replace({inner}, '""', '"'), {cell})"""


def column_names(header: str) -> str:
    """Parse column names from a header line. Return null if the quoting is malformed."""
    return f"transform({split_cells(header)}, cell -> {unquote('cell')})"


def parse_label(text: str) -> str:
    """Return the text unchanged, or null if it is a null literal."""
    return f"CASE WHEN {text} NOT IN ({_NULL_LITERALS}) THEN {text} END"


def parse_number(text: str) -> str:
    """Parse a decimal number with an optional exponent as a double. Return null if it is invalid."""
    return rf"CASE WHEN {text} RLIKE r'\A{_DECIMAL_PATTERN}\z' THEN double({text}) END"


def parse_event_time(text: str) -> str:
    """Parse an ISO-like timestamp, assuming UTC if it has no offset. Return null if it is invalid."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{_LOCAL_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})\z' THEN {text}
        WHEN {text} RLIKE r'\A{_LOCAL_TIME_PATTERN}\z' THEN concat({text}, 'Z') END AS timestamp)"""


def safe_folder_name(label: str, unique_key: str) -> str:
    """Build a short, filesystem-safe folder name from the sanitized label and a hash of the unique key."""
    return f"concat(left(regexp_replace(coalesce({label}, ''), '[^A-Za-z0-9_]+', '-'), 48), '_', md5({unique_key}))"
