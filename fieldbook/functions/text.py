"""Clean, normalise and hash text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName

# Characters with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def clean_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, and replace null with an empty string."""
    return null_to_empty(F.btrim(text, F.lit(WHITE_SPACE)))


def customer_key(
    customer_id: ColumnOrName = "customer_id", store_id: ColumnOrName = "store_id"
) -> Column:
    """Build the composite key `<customer_id>_<store_id>` used by routes and publications."""
    return F.concat(customer_id, F.lit("_"), store_id)


def pad_code(code: ColumnOrName, width: int) -> Column:
    """Left-pad a code with zeros. Unlike `lpad`, this never truncates a longer code."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def decimal_point(text: ColumnOrName) -> Column:
    """Replace decimal commas with decimal points."""
    return F.replace(text, F.lit(","), F.lit("."))


def replace_double_quotes(text: ColumnOrName) -> Column:
    """Replace double quotes with single quotes."""
    return F.replace(text, F.lit('"'), F.lit("'"))


def fold_name(name: ColumnOrName) -> Column:
    """Strip accents from a name, then uppercase and trim it: ' São João ' gives 'SAO JOAO'.

    Spark has no function for Unicode decomposition, so this calls its bundled ICU library. The
    call is only allowed in a projection or filter, so select the result before joining on it.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        null_to_empty(name),
        F.lit(False),
    )
    return clean_text(F.upper(F.regexp_replace(decomposed, "[\u0300-\u036f]", "")))


def slug(name: ColumnOrName) -> Column:
    """Lowercase a name and remove all whitespace, preserving accents and punctuation."""
    return F.translate(F.lower(name), WHITE_SPACE, "")


def normalized_digest(secret: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of a trimmed, lowercased access code."""
    return F.sha2(F.lower(clean_text(secret)), 256)
