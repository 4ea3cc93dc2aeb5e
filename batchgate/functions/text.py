"""Column expressions for the text rules of a batch.

Everything here is a built-in Spark expression that runs inside whole-stage
code generation, except :func:`nfc`, the one place Python is needed (Spark has
no Unicode normalization function).  Apply :func:`nfc` to distinct ids only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.schemas import CANONICAL_DELTA, DELTA_VARIANTS, NULL_TOKENS

# A number in a result file: an optionally signed decimal with at most one
# point and an optional exponent, or nan / inf / infinity in any case.
NUMBER_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))\z"
)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
NON_ASCII_CHAR = r"([^\x00-\x7F])"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
VARIANT_PATTERN = "[" + "".join(DELTA_VARIANTS) + "]"

ALL_ASCII_LABEL = "(all ASCII)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the whole field equals a null token, else the field unchanged."""
    c = col_(c)
    return F.when(~c.isin(*tokens), c)


def is_csv(c: Column | str) -> Column:
    """True for file names that end in '.csv' (case-sensitive)."""
    return col_(c).endswith(".csv")


def file_id(c: Column | str) -> Column:
    """The experiment id of a result file: its name minus the final '.csv'."""
    c = col_(c)
    return F.when(c.endswith(".csv"), c.substr(F.lit(1), F.length(c) - 4))


def has_non_ascii(c: Column | str) -> Column:
    return F.coalesce(col_(c).rlike(NON_ASCII_PATTERN), F.lit(False))


def has_variant(c: Column | str) -> Column:
    """True when the text holds a look-alike delta; NULL holds none."""
    return F.coalesce(col_(c).rlike(VARIANT_PATTERN), F.lit(False))


def canonical_deltas(c: Column | str) -> Column:
    """Rewrite every look-alike delta to U+0394, leaving all else as it is."""
    return F.translate(col_(c), "".join(DELTA_VARIANTS), CANONICAL_DELTA * len(DELTA_VARIANTS))


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC of each value (NULL stays NULL)."""
    return values.str.normalize("NFC")


def normalized_id(c: Column | str) -> Column:
    """The match key of an id: look-alike deltas mapped to U+0394, then NFC."""
    return nfc(canonical_deltas(c))


def codepoints(c: Column | str, fallback: str = "") -> Column:
    """Each non-ASCII character as 'X=U+XXXX', in string order, joined by spaces.

    ASCII-only, empty and NULL text give ``fallback``.
    """
    chars = F.regexp_extract_all(F.coalesce(col_(c), F.lit("")), F.lit(NON_ASCII_CHAR), 1)
    listed = F.transform(
        chars, lambda ch: F.concat(ch, F.lit("=U+"), F.format_string("%04X", F.ascii(ch)))
    )
    return F.when(F.size(listed) > 0, F.array_join(listed, " ")).otherwise(F.lit(fallback))


def is_number(c: Column | str) -> Column:
    return col_(c).rlike(NUMBER_PATTERN)


def _value(number: Column) -> Column:
    return F.coalesce(number.try_cast("double"), F.lit(float("nan")))


def to_double(c: Column | str) -> Column:
    """Parse number text (see :data:`NUMBER_PATTERN`); anything else is NULL.

    Spark's cast reads every accepted form except a signed nan, the only case
    in which it returns NULL for text that matched the pattern.
    """
    c = col_(c)
    return F.when(c.rlike(NUMBER_PATTERN), _value(c))


def number_value(c: Column | str) -> Column:
    """The value of text that is known to be a number (see :func:`is_number`); NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNotNull(), _value(c))


def is_malformed_number(c: Column | str) -> Column:
    """Present (after null tokens) but not a number."""
    v = nullify(c)
    return v.isNotNull() & ~v.rlike(NUMBER_PATTERN)


def parse_manifest_date(c: Column | str) -> Column:
    """A manifest date: yyyy-MM-dd or M/d/yy (20yy), and a real calendar day."""
    c = col_(c)
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yy"))
    )


def is_bad_date(c: Column | str) -> Column:
    """Present after null tokens, yet no accepted date."""
    v = nullify(c)
    return v.isNotNull() & parse_manifest_date(v).isNull()


def header_width(c: Column | str) -> Column:
    """Number of comma-separated names in a header; NULL for a missing header."""
    c = col_(c)
    return F.when(c.isNotNull(), F.size(F.split(c, ",", -1)))


def header_has(c: Column | str, name: str) -> Column:
    return F.coalesce(F.array_contains(F.split(col_(c), ",", -1), name), F.lit(False))


def list_nonnull(*labelled: tuple[Column, str]) -> Column:
    """Array of the labels whose condition holds, in the given order."""
    arr = F.array(*[F.when(cond, F.lit(label)) for cond, label in labelled])
    return F.filter(arr, lambda x: x.isNotNull())
