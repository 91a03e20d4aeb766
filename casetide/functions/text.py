"""String cleaning for names and cell values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.functions.arguments import ColumnOrName, as_column
from casetide.presets import NULL_TOKEN

# The code points with Unicode's White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
        + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

SEXES = ("Female", "Male")


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace, including the non-breaking spaces that ``trim`` leaves."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def plain_form(name: ColumnOrName) -> Column:
    """Normalise a name for comparison by trimming and lowercasing it."""
    return F.lower(trim_white_space(name))


def strip_footnotes(name: ColumnOrName) -> Column:
    """Remove everything from the first ``[`` to the last ``]`` and trim: ``A[a] B[b]`` becomes ``A``."""
    return trim_white_space(F.regexp_replace(name, r"(?s)\[.+\]", ""))


def known_sex(text: ColumnOrName) -> Column:
    """Normalise lower-, upper- or title-case values to ``Female`` or ``Male``; return null for anything else."""
    text = as_column(text)
    return F.coalesce(
        *(F.when(text.isin(sex, sex.lower(), sex.upper()), sex) for sex in SEXES)
    )


def null_if_token(
    text: ColumnOrName, tokens: Sequence[str] = ("", NULL_TOKEN)
) -> Column:
    """Replace the missing-value placeholders in ``tokens`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def cell_at(cells: ColumnOrName, index: int) -> Column:
    """Return the element at a zero-based index (negative counts from the end), or null if out of bounds."""
    return F.try_element_at(cells, F.lit(index + 1 if index >= 0 else index))
