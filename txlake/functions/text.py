"""SQL expression builders for parsing the lab's text formats: CSV, GTF attributes and HTML.

The builders work on SQL strings rather than Columns, so they can also be used inside SQL lambdas.
"""

_LINE_END = r"\r\n|\r|\n"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_GTF_ITEM = r'(?:[^;"]++|"[^"]*+")*+;'


def split_lines(text: str) -> str:
    """Split text on LF, CRLF or CR, ignoring one trailing line ending. Null or empty input gives an empty array."""
    body = rf"regexp_replace({text}, r'(?:{_LINE_END})\z', '')"
    return f"IF({text} != '', split({body}, r'{_LINE_END}'), array())"


def csv_fields(line: str) -> str:
    """Parse one CSV record into an array of unquoted fields. Empty fields become null."""
    raw_fields = (
        rf"regexp_extract_all(',' || {line}, r',({_QUOTED_FIELD}(?=,|\z)|[^,]*)')"
    )
    is_quoted = rf"""startswith(field, '"') AND field RLIKE r'\A{_QUOTED_FIELD}\z'"""
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""
        transform({raw_fields}, field ->
            CASE WHEN field IN ('', '""') THEN NULL WHEN {is_quoted} THEN {unquoted} ELSE field END)"""


def parse_decimal(text: str, allow_trailing_dot: bool = False) -> str:
    """Parse an unsigned decimal as a double, or null if invalid. `allow_trailing_dot` also accepts the form `100.`."""
    quantifier = "*" if allow_trailing_dot else "+"
    return rf"try_cast(regexp_substr({text}, r'\A[0-9]+(\.[0-9]{quantifier})?\z') AS DOUBLE)"


def gtf_attribute(key: str) -> str:
    """Extract the unquoted value of the first `attributes` entry with exactly this key, or null if there is none."""
    pattern = (
        rf'\A(?:(?!\s*{key}\s){_GTF_ITEM})*+\s*{key}\s+"?((?<=")[^"]*|[^;"]*[^;"\s])'
    )
    return f"get(regexp_extract_all(attributes, r'{pattern}'), 0)"


def has_gtf_tag(tag: str) -> str:
    """Check whether any `tag` entry in `attributes` has the given value."""
    tag_pattern = rf'\s*tag\s+(?:"{tag}"|{tag})\s*(?:;|\z)'
    return rf"(contains(attributes, '{tag}') AND attributes RLIKE r'\A(?:(?!{tag_pattern}){_GTF_ITEM})*+{tag_pattern}')"


def html_to_text(html: str) -> str:
    """Strip HTML tags, decode `&lt;`, `&gt;` and `&amp;`, and trim surrounding whitespace."""
    text = f"regexp_replace({html}, '<[^>]*>', '')"
    decoded = (
        f"replace(replace(replace({text}, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"
    )
    return rf"btrim({decoded}, ' \t\n\r\u000B\u000C')"


def escape_html(text: str) -> str:
    """Escape `&`, `<` and `>` so the text is safe to place between HTML tags."""
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
