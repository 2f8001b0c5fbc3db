"""Landing folders of JSON-lines envelopes.

The extract tool drops files into one folder per load day, ``<root>/yyyy/MM/dd``.
A file whose name starts with ``_`` or ``.`` is still being written and is
never read.  Lines are parsed the way Spark's JSON reader parses JSON-lines
files: a blank line gives nothing, an object gives one envelope, an array of
objects gives one envelope per element, and anything that is not valid JSON
gives one all-NULL envelope.  Where text is expected, a number, object or array
keeps the text it was written with.  Keys are case-sensitive, unknown keys are
ignored and a payload that is not an object gives NULL payload fields.

Lines can come from files (``read_landing_lines``) or from a table of lines
that keeps the folder and file name of each line; both go through
``envelopes_from_lines`` so that the folder, file and line of every envelope
stay known, which the quarantine and the parse reports need.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.functions.dates import day_folder
from visitlens.schemas import ENVELOPE_SCHEMA, PAYLOAD_FIELDS

LINE = "line"
LOAD_DAY = "load_day"
FILE_NAME = "file_name"

# JSON white space: a line made only of these is blank and skipped.
_BLANK = r"^[ \t\r\n]*$"

_ENVELOPES = T.ArrayType(ENVELOPE_SCHEMA)


def readable_file(file_name: Column) -> Column:
    """False for files still being written: names starting with ``_`` or ``.``."""
    return ~(file_name.startswith("_") | file_name.startswith("."))


def is_blank(line: Column) -> Column:
    return line.rlike(_BLANK)


# A JSON string: no raw control characters, and a backslash takes the next character with it.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'


def json_type(line: Column) -> Column:
    """object, array or other for a line that is one valid JSON value, else NULL.

    Each test alone lets something through: text after the value, brackets
    that close nothing, and single quotes or raw control characters in strings.
    """
    strict = ~F.regexp_replace(line, _STRING, "").rlike("[\"']")
    valid = (
        (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"x":'), line, F.lit("}"))).isNotNull()
        & F.when(line.rlike(r"['\x00-\x1F]"), strict).otherwise(True)
    )
    opening = F.substring(F.ltrim(F.translate(line, "\t\r\n", "   ")), 1, 1)
    kind = F.when(opening == "{", "object").when(opening == "[", "array").otherwise("other")
    return F.when(valid, kind)


# Everything up to a bare number, skipping strings whole; then the number.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*)'


def numbers_as_text(line: Column) -> Column:
    """The line with bare numbers in quotes, since ``from_json`` would write decimals anew."""
    return F.when(line.rlike("[0-9][.eE]"), F.regexp_replace(line, _BARE_NUMBER, '$1"$2"')).otherwise(line)


def _nested(depth: int) -> str:
    """Pattern of an object or array that holds up to ``depth`` levels of others."""
    inner = f"|{_nested(depth - 1)}" if depth else ""
    return rf'[{{\[](?:[^"{{}}\[\]]++|{_STRING}{inner})*+[}}\]]'


# A text field whose value is an object or array.  A quoted name before a colon is always a key.
_TEXT_KEY = rf'"(?:{"|".join(("_airbyte_emitted_at", *PAYLOAD_FIELDS))})"[ \t\r]*+:[ \t\r]*+'
_NESTED_TEXT = _TEXT_KEY + _nested(12)


def nested_as_text(line: Column) -> Column:
    """The line with objects and arrays in text fields turned into strings of their JSON text.

    ``from_json`` would write them anew, without white space and with other numbers.
    """

    def quoted(field: Column) -> Column:
        value = F.regexp_replace(field, f"^{_TEXT_KEY}", "")
        for sign, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\t", "\\t"), ("\r", "\\r")):
            value = F.replace(value, F.lit(sign), F.lit(escaped))
        return F.concat(F.regexp_extract(field, f"^{_TEXT_KEY}", 0), F.lit('"'), value, F.lit('"'))

    fields = F.transform(F.regexp_extract_all(line, F.lit(_NESTED_TEXT), F.lit(0)), quoted)
    between = F.split(line, _NESTED_TEXT)
    whole = F.array_join(F.transform(between, lambda text, i: F.concat(text, F.coalesce(F.get(fields, i), F.lit("")))), "")
    return F.when(line.rlike(_TEXT_KEY + r"[{\[]"), whole).otherwise(line)


def parsed_envelopes(line: Column) -> Column:
    """Envelopes held by a line: an object gives one, an array of objects one per element.

    NULL when the line is not valid JSON, or its top level is neither an
    object nor an array of objects.  The validity test comes first because
    ``from_json`` keeps the fields it read before a truncation.
    """
    return F.when(json_type(line).isin("object", "array"), F.from_json(numbers_as_text(nested_as_text(line)), _ENVELOPES))


def is_bad_line(line: Column) -> Column:
    """A non-blank line that holds no readable envelope."""
    return ~is_blank(line) & parsed_envelopes(line).isNull()


def envelopes_from_lines(lines: DataFrame, line_col: str = LINE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per envelope: ``keep`` columns, ``_airbyte_emitted_at`` and ``_airbyte_data``.

    Blank lines give no row; a bad line gives one all-NULL envelope.
    """
    line = F.col(line_col)
    # coalesce names the parsed array once, so each line is parsed once.
    envelopes = F.coalesce(parsed_envelopes(line), F.array(F.lit(None).cast(ENVELOPE_SCHEMA)))
    return lines.where(~is_blank(line)).select(*keep, F.inline(envelopes))


def good_envelopes_from_lines(lines: DataFrame, line_col: str = LINE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like ``envelopes_from_lines`` but bad lines give no row (they go to quarantine)."""
    line = F.col(line_col)
    return lines.where(~is_blank(line)).select(*keep, F.inline(parsed_envelopes(line)))


def folder_lines(lines: DataFrame, run_date=None) -> DataFrame:
    """Readable lines of a line table, optionally only the folder of ``run_date``."""
    if run_date is not None:
        lines = lines.where(F.col(LOAD_DAY) == F.lit(day_folder(run_date)))
    return lines.where(readable_file(F.col(FILE_NAME)))


def read_landing_lines(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Lines of the landing files as (load_day, file_name, line).

    With ``run_date`` only ``<root>/yyyy/MM/dd`` is listed, never the whole root.
    Spark's file listing already skips ``_`` and ``.`` files.
    """
    path = os.path.join(root, day_folder(run_date)) if run_date is not None else os.path.join(root, "*", "*", "*")
    df = spark.read.text(path)
    file_path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(file_path, r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$", 1).alias(LOAD_DAY),
        F.col("_metadata.file_name").alias(FILE_NAME),
        F.col("value").alias(LINE),
    )


def read_raw_day(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Read one landing folder with Spark's JSON reader against the declared envelope schema.

    The schema is always given, so nothing is inferred; a missing folder raises.
    """
    return spark.read.schema(ENVELOPE_SCHEMA).json(os.path.join(root, day_folder(run_date)))


# ---------------------------------------------------------------- line reports

def line_status(line: Column, file_name: Column) -> Column:
    """skipped, blank, object, array or bad."""
    return (
        F.when(~readable_file(file_name), F.lit("skipped"))
        .when(is_blank(line), F.lit("blank"))
        .otherwise(F.when(json_type(line).isin("object", "array"), json_type(line)).otherwise("bad"))
    )


# Stands before strings that begin with a brace; no text holds this noncharacter.
_MARK = "\ufdd0"


def _texts_marked(line: Column) -> Column:
    """Valid JSON in which no string begins with a brace, so that a brace tells an object."""
    return F.regexp_replace(line, r'(?<!\\)"(\s*)\{', f'"{_MARK}$1{{')


def object_texts(line: Column) -> Column:
    """JSON text of every object the line holds: itself, or its elements that are objects."""
    marked, kind = _texts_marked(line), json_type(line)
    elements = F.filter(F.from_json(marked, T.ArrayType(T.StringType())), lambda x: x.startswith("{"))
    return F.when(kind == "object", F.array(marked)).when(kind == "array", elements).otherwise(F.array())


def payload_keys(envelope_text: Column) -> Column:
    """Distinct keys of the envelope's ``_airbyte_data`` object, unescaped; NULL when not an object."""
    payload = F.get_json_object(_texts_marked(envelope_text), "$._airbyte_data")
    keys = F.transform(F.json_object_keys(payload), lambda key: F.replace(key, F.lit(_MARK), F.lit("")))
    return F.array_distinct(F.when(payload.startswith("{"), keys))


DECLARED_PAYLOAD_KEYS = PAYLOAD_FIELDS
