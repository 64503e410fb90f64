"""Zinc scalar literals as Column expressions: cell splitting, kind detection, typed values.

Everything here is a regular expression or a built-in string function, so
parsing runs inside whole-stage code generation.  Java regex syntax.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwise.functions.tags import tag_struct

# Building blocks of the literal grammar.  Loops are possessive (``*+``, ``++``): Java
# matches a possessive group loop iteratively, while a backtracking one recurses once
# per iteration and overflows the task's stack on long cells.  The alternatives of
# every loop start with different characters, so no match needs backtracking.
STR = r'"(?:[^"\\]++|\\.)*+"'
URI = r"`(?:[^`\\]++|\\.)*+`"
REF_ID = r"[A-Za-z0-9_:.~-]+"
REF = rf"@{REF_ID}(?: {STR})?"
OFFSET = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
CITY = r"[A-Za-z][A-Za-z0-9_+/-]*"
DATETIME = rf"{DATE}T{TIME}{OFFSET}(?: {CITY})?"
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
COORD = rf"C\(\s*{DECIMAL}\s*,\s*{DECIMAL}\s*\)"
XSTR = rf"[A-Z][A-Za-z0-9_]*\({STR}\)"
UNIT_FIRST = r"A-Za-z%_/$\x{0080}-\x{10FFFF}"
UNIT = rf"[{UNIT_FIRST}][{UNIT_FIRST}0-9]*"
NUMBER = rf"(?!0x)(-?[0-9][0-9_]*(?:\.[0-9][0-9_]*)?(?:[eE][+-]?[0-9]+)?)((?:{UNIT})?)"
HEX = r"0x_*+[0-9a-fA-F][0-9a-fA-F_]*"
SYMBOL = rf"\^{REF_ID}"
# Levels to which the patterns below follow lists, dicts and grids inside their own kind;
# the readers mask deeper ones first (see ``tagwise.functions.nesting``).
NESTING = 12


def _nested(opening: str, closing: str, plain: str) -> str:
    """A bracketed literal that may hold strings and, to ``NESTING`` levels, itself."""
    pattern = rf'{opening}(?:{plain}|{STR})*+{closing}'
    for _ in range(NESTING - 1):
        pattern = rf'{opening}(?:{plain}|{STR}|{pattern})*+{closing}'
    return pattern


LIST = _nested(r"\[", r"\]", r'[^\[\]"]++')
DICT = _nested(r"\{", r"\}", r'[^{}"]++')
NESTED_GRID = _nested("<<", ">>", r'[^<>"]++|<(?!<)|>(?!>)')

# One cell of a row line: a run of quoted, bracketed or plain pieces up to a comma.
# A lone ``C`` is its own piece so that a coordinate is tried first.
CELL = rf'(?:{STR}|{URI}|{LIST}|{DICT}|{NESTED_GRID}|{COORD}|[^,"`\[{{<C]++|C)*+'
CELL_SPLIT = rf"(?<=^|,){CELL}(?=,|$)"

# One meta item: a name, optionally ":" and a value; items are separated by spaces.
META_VALUE = rf'(?:{STR}|{URI}|{REF}|{DATETIME}|{COORD}|{XSTR}|{LIST}|{DICT}|[^\s"`]+)'
NAME = r"[\p{L}_][\p{L}\p{N}_]*"
META_ITEM = rf"(?<=^|\s){NAME}(?::{META_VALUE})?(?=\s|$)"

SCALAR_RULES = [
    ("marker", r"M"), ("na", r"NA"), ("remove", r"R"), ("bool", r"[TF]"),
    ("number", r"NaN|INF|-INF|" + NUMBER + "|" + HEX),
    ("str", STR), ("uri", URI), ("ref", REF), ("symbol", SYMBOL), ("dateTime", DATETIME),
    ("date", DATE), ("time", TIME), ("coord", COORD), ("xstr", XSTR),
    ("list", LIST), ("dict", DICT), ("grid", NESTED_GRID),
]

VALID_LITERAL = "^(?:" + "|".join(f"(?:{p})" for _, p in SCALAR_RULES) + r"|N|)$"

ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}


def split_cells(line: Column) -> Column:
    """Comma-separated cells of a Zinc line; commas inside literals do not split."""
    return F.regexp_extract_all(line, F.lit(CELL_SPLIT), 0)


def cells_rejoin(line: Column) -> Column:
    """True when the split cells rebuild the whole line (no unterminated literal)."""
    return F.array_join(split_cells(line), ",") == line


def valid_literal(text: Column) -> Column:
    """True for text that a literal rule covers and whose date, if it is one, exists."""
    day = F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd"))
    instant = F.try_to_timestamp(F.regexp_extract(text, r"^(\S+)", 1))
    exists = (
        F.when(text.rlike(f"^{DATE}$"), day.isNotNull())
        .when(text.rlike(f"^{DATE}T"), instant.isNotNull())
        .otherwise(F.lit(True))
    )
    return text.rlike(VALID_LITERAL) & exists


def literal_kind(text: Column) -> Column:
    """Kind of one literal text; ``error`` when no rule matches."""
    expr = None
    for kind, pattern in SCALAR_RULES:
        cond = text.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("error"))


def unescape(inner: Column) -> Column:
    """Resolve backslash escapes: \\uXXXX (surrogate pairs joined), \\n \\t \\r \\b \\f, \\x -> x.

    Half of a surrogate pair is no character and becomes U+FFFD.
    """
    pieces = F.regexp_extract_all(inner, F.lit(r"((?:\\u[0-9a-fA-F]{4})+|\\.|[^\\]+)"), 1)

    def piece(p: Column) -> Column:
        high, low = r"\\u[dD][89abAB]..", r"\\u[dD][c-fC-F].."
        whole = F.regexp_replace(p, rf"{high}(?!{low})", r"\\ufffd")
        whole = F.regexp_replace(whole, rf"(?<!{high}){low}", r"\\ufffd")
        hexes = F.regexp_replace(whole, r"\\u", "")
        out = F.when(p.startswith("\\u") & (F.length(p) >= 6), F.decode(F.unhex(hexes), "UTF-16BE"))
        for code, char in ESCAPES.items():
            out = out.when(p == F.lit("\\" + code), F.lit(char))
        return out.when(p.startswith("\\"), F.substring(p, 2, 1)).otherwise(p)

    return F.array_join(F.transform(pieces, piece), "")


def hex_value(digits: Column) -> Column:
    """The double nearest to a hexadecimal number of any length.

    Sixteen leading digits decide, if the last of them is made odd where anything follows.
    """
    digits = F.regexp_replace(digits, "^0+(?=.)", "")
    rest = F.substring(digits, 17, 1 << 30)
    odd = F.translate(F.upper(F.substring(digits, 16, 1)), "02468ACE", "13579BDF")
    lead = F.when(rest.rlike("[^0]"), F.concat(F.substring(digits, 1, 15), odd)).otherwise(F.substring(digits, 1, 16))
    return F.conv(lead, 16, 10).try_cast("double") * F.pow(F.lit(16.0), F.length(rest))


def number_value(text: Column) -> tuple[Column, Column]:
    """(value, unit) of a number literal."""
    digits = F.regexp_replace(F.regexp_extract(text, f"^{NUMBER}$", 1), "_", "")
    unit = F.regexp_extract(text, f"^{NUMBER}$", 2)
    value = (
        F.when(text == "NaN", F.lit(float("nan")))
        .when(text == "INF", F.lit(float("inf")))
        .when(text == "-INF", F.lit(float("-inf")))
        .when(text.rlike(f"^{HEX}$"), hex_value(F.regexp_replace(F.substring(text, 3, 1 << 30), "_", "")))
        .otherwise(digits.try_cast("double"))
    )
    return value, F.when(unit != "", unit)


def time_text(text: Column) -> Column:
    """Time text as HH:mm:ss with a fraction of up to six digits when it is non-zero."""
    parts = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?$"
    hh = F.lpad(F.regexp_extract(text, parts, 1), 2, "0")
    mm = F.regexp_extract(text, parts, 2)
    ss = F.regexp_extract(text, parts, 3)
    frac = F.rpad(F.substring(F.regexp_extract(text, parts, 4), 1, 6), 6, "0")
    base = F.concat(hh, F.lit(":"), mm, F.lit(":"), F.when(ss == "", F.lit("00")).otherwise(ss))
    return F.when((frac == "000000"), base).otherwise(F.concat(base, F.lit("."), frac))


def typed_literal(text: Column, kind: Column) -> Column:
    """TAG value of a literal whose kind is already known (``kind`` from literal_kind)."""
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    n, unit = number_value(text)
    dt_part = F.regexp_extract(text, r"^(\S+)", 1)
    city = F.regexp_extract(text, r"^\S+ (.+)$", 1)
    ref_dis = F.regexp_extract(text, rf"^@{REF_ID} \"(.*)\"$", 1)
    coord = rf"^C\(\s*({DECIMAL})\s*,\s*({DECIMAL})\s*\)$"
    xstr = rf'^([A-Z][A-Za-z0-9_]*)\("(.*)"\)$'

    def is_(k: str) -> Column:
        return kind == F.lit(k)

    return tag_struct(
        kind=kind,
        b=F.when(is_("bool"), text == "T"),
        n=F.when(is_("number"), n),
        unit=F.when(is_("number"), unit),
        s=(
            F.when(is_("str"), unescape(inner))
            .when(is_("uri"), F.regexp_replace(inner, r"\\`", "`"))
            .when(is_("ref"), F.regexp_extract(text, rf"^@({REF_ID})", 1))
            .when(is_("symbol"), F.substring(text, F.lit(2), F.length(text) - 1))
            .when(is_("time"), time_text(text))
            .when(is_("xstr"), unescape(F.regexp_extract(text, xstr, 2)))
        ),
        dis=(
            F.when(is_("ref") & text.contains('"'), unescape(ref_dis))
            .when(is_("xstr"), F.regexp_extract(text, xstr, 1))
        ),
        d=F.when(is_("date"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")),
        ts=F.when(is_("dateTime"), F.try_to_timestamp(dt_part)),
        tz=F.when(is_("dateTime") & (city != ""), city),
        lat=F.when(is_("coord"), F.regexp_extract(text, coord, 1).try_cast("decimal(18,12)")),
        lng=F.when(is_("coord"), F.regexp_extract(text, coord, 2).try_cast("decimal(18,12)")),
        raw=F.when(kind.isin("list", "dict", "grid", "error"), text),
    )
