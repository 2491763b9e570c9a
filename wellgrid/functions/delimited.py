"""Parse comma- and tab-separated exports and normalize their table and column names.

These helpers take and return SQL expressions so they can also be used in higher-order functions.
"""

from __future__ import annotations

from collections.abc import Callable

# Strings that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")
# Field separator by file extension. An ".xls" export is actually tab-separated text.
SEPARATORS = {".csv": ",", ".xls": "\t"}


def split_line(line: str, file_name: str = "file_name") -> str:
    """Split a line into fields on unquoted separators, preserving the quotes."""
    branches = []
    for suffix, sep in SEPARATORS.items():
        pattern = f'("(?:[^"]++|"")*+"|[^{sep}]*+){sep}'
        fields = f"regexp_extract_all({line} || '{sep}', '{pattern}', 1)"
        branches.append(f"WHEN endswith({file_name}, '{suffix}') THEN {fields}")
    return f"CASE {' '.join(branches)} END"


def _with_record_pattern(build_expr: Callable[[str], str]) -> str:
    """Build a CASE on ``file_name`` that applies ``build_expr`` to each format's record regex.

    The regex matches one record, and group 1 excludes the line terminator. A record ends at an
    unquoted line terminator. Only a quote at the start of a field opens a quoted section.
    """
    branches = []
    for suffix, sep in SEPARATORS.items():
        field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{sep}\r\n]*+'
        record_pattern = rf"({field_pattern}(?:{sep}{field_pattern})*+)(?:\r\n?+|\n)"
        branches.append(
            f"WHEN endswith(file_name, '{suffix}') THEN {build_expr(record_pattern)}"
        )
    return f"CASE {' '.join(branches)} END"


def find_record_end(text: str, last: bool = False) -> str:
    """Return the end offset of the first or last complete record, or null if there is none."""
    quantifier = "*+" if last else ""
    prefix = _with_record_pattern(
        lambda pattern: f"regexp_extract({text}, r'^(?:{pattern}){quantifier}', 0)"
    )
    return f"nullif(length({prefix}), 0)"


def split_records(text: str) -> str:
    """Split text into records without line terminators. Expects only complete records."""
    return _with_record_pattern(
        lambda pattern: f"regexp_extract_all({text}, r'{pattern}', 1)"
    )


def unquote(field: str) -> str:
    is_quoted = (
        f"""startswith({field}, '"') AND endswith({field}, '"') AND {field} != '"'"""
    )
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if({is_quoted}, replace({inner}, '""', '"'), {field})"""


def parse_field(field: str) -> str:
    """Return the unquoted field value, or null if it is missing or a null marker."""
    markers = ", ".join(f"""'{marker}', '"{marker}"'""" for marker in NULL_MARKERS)
    return f"CASE WHEN {field} NOT IN ({markers}) THEN {unquote(field)} END"


def field_values(fields: str) -> str:
    return f"transform({fields}, field -> {parse_field('field')})"


def table_name(file_name: str) -> str:
    """Convert a file name to a lowercase identifier, dropping the extension and any commas."""
    stem = rf"regexp_replace({file_name}, r'\.[^.]*\z|,', '')"
    name = f"lower(regexp_replace({stem}, '[^A-Za-z0-9]', '_'))"
    return f"coalesce(nullif(regexp_replace({name}, '^(?=[0-9])', '_'), ''), 'table')"


def normalize_column_name(header: str, position: str) -> str:
    """Convert a header to an identifier, or ``col_<position>`` if empty or starting with a digit."""
    name = rf"regexp_replace(trim({header}), r'[^\p{{L}}\p{{N}}]', '_')"
    return rf"if(trim({header}) RLIKE r'^(\p{{N}}|\z)', 'col_' || {position}, {name})"


def deduplicate_names(names: str) -> str:
    """Make an array of names unique, ignoring case, by suffixing all but the first occurrence.

    The suffix is the column index, preceded by as many underscores as needed to avoid a collision.
    """
    lower_names = f"transform({names}, other -> lower(other))"
    candidates = (
        f"transform(sequence(1, size({names})), k -> name || repeat('_', k) || i)"
    )
    unique_name = f"filter({candidates}, option -> NOT array_contains({lower_names}, lower(option)))[0]"
    is_first = f"array_position({lower_names}, lower(name)) = i + 1"
    return f"transform({names}, (name, i) -> if({is_first}, name, {unique_name}))"
